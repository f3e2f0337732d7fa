SELECT customer_id, label,
    coalesce(gender IN ('Yes', 'Male'), false)::DOUBLE AS gender,
    coalesce(senior_citizen, 0) AS senior_citizen,
    coalesce(partner IN ('Yes', 'Male'), false)::DOUBLE AS partner,
    coalesce(dependents IN ('Yes', 'Male'), false)::DOUBLE AS dependents,
    {{standardised tenure}} AS tenure,
    coalesce(phone_service IN ('Yes', 'Male'), false)::DOUBLE AS phone_service,
    (dense_rank() OVER (ORDER BY multiple_lines) - 1)::DOUBLE AS multiple_lines,
    (dense_rank() OVER (ORDER BY internet_service) - 1)::DOUBLE AS internet_service,
    (dense_rank() OVER (ORDER BY online_security) - 1)::DOUBLE AS online_security,
    (dense_rank() OVER (ORDER BY online_backup) - 1)::DOUBLE AS online_backup,
    (dense_rank() OVER (ORDER BY device_protection) - 1)::DOUBLE AS device_protection,
    (dense_rank() OVER (ORDER BY tech_support) - 1)::DOUBLE AS tech_support,
    (dense_rank() OVER (ORDER BY streaming_tv) - 1)::DOUBLE AS streaming_tv,
    (dense_rank() OVER (ORDER BY streaming_movies) - 1)::DOUBLE AS streaming_movies,
    (dense_rank() OVER (ORDER BY contract) - 1)::DOUBLE AS contract,
    coalesce(paperless_billing IN ('Yes', 'Male'), false)::DOUBLE AS paperless_billing,
    (dense_rank() OVER (ORDER BY payment_method) - 1)::DOUBLE AS payment_method,
    {{standardised monthly_charges}} AS monthly_charges,
    {{standardised total_charges}} AS total_charges
FROM {{clean_customers}}
JOIN (SELECT customer_id, coalesce(churn = 'Yes', false)::INT AS label FROM subscribers) USING (customer_id)
