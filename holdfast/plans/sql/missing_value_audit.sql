-- The row without a customer keeps every column in the result when the table is empty.
WITH padded AS (
    SELECT * FROM {{typed_subscribers}} UNION ALL BY NAME SELECT NULL::VARCHAR AS customer_id
), numbers AS (
    SELECT customer_id, column_name, value
    FROM padded
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        senior_citizen, tenure, monthly_charges, total_charges, support_calls
    ))
), texts AS (
    SELECT customer_id, column_name, value, count(*) OVER (PARTITION BY column_name, value) AS n_alike
    FROM padded
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        gender, partner, dependents, phone_service, multiple_lines, internet_service, online_security,
        online_backup, device_protection, tech_support, streaming_tv, streaming_movies, contract,
        paperless_billing, payment_method, churn, dealer_code
    ))
)
SELECT column_name, count(customer_id) AS n_rows, n_rows - count(value) AS n_missing,
    median(value) AS fill_number, NULL AS fill_text
FROM numbers GROUP BY column_name
UNION ALL
SELECT column_name, count(customer_id), count(customer_id) - count(value),
    NULL, first(value ORDER BY n_alike DESC, value) FILTER (value IS NOT NULL)
FROM texts GROUP BY column_name
