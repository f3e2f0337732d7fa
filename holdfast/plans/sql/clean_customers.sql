SELECT customer_id,
    {{or_commonest gender}} AS gender,
    coalesce(senior_citizen, median(senior_citizen) OVER ()) AS senior_citizen,
    {{or_commonest partner}} AS partner,
    {{or_commonest dependents}} AS dependents,
    coalesce(tenure, median(tenure) OVER ()) AS tenure,
    {{or_commonest phone_service}} AS phone_service,
    {{or_commonest multiple_lines}} AS multiple_lines,
    {{or_commonest internet_service}} AS internet_service,
    {{or_commonest online_security}} AS online_security,
    {{or_commonest online_backup}} AS online_backup,
    {{or_commonest device_protection}} AS device_protection,
    {{or_commonest tech_support}} AS tech_support,
    {{or_commonest streaming_tv}} AS streaming_tv,
    {{or_commonest streaming_movies}} AS streaming_movies,
    {{or_commonest contract}} AS contract,
    {{or_commonest paperless_billing}} AS paperless_billing,
    {{or_commonest payment_method}} AS payment_method,
    coalesce(monthly_charges, median(monthly_charges) OVER ()) AS monthly_charges,
    coalesce(total_charges, median(total_charges) OVER ()) AS total_charges,
    {{or_commonest churn}} AS churn,
    {{or_commonest dealer_code}} AS dealer_code,
    coalesce(support_calls, median(support_calls) OVER ()) AS support_calls
FROM {{typed_subscribers}}
