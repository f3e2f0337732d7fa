SELECT customer_id, source_name, line_no, count(*) OVER (PARTITION BY customer_id) - 1 AS n_dropped,
    gender, senior_citizen, partner, dependents, tenure, phone_service, multiple_lines, internet_service,
    online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies,
    contract, paperless_billing, payment_method, monthly_charges, total_charges, churn
FROM {{records}}
QUALIFY is_kept
