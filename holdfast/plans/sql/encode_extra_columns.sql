SELECT customer_id, dense_rank() OVER (ORDER BY dealer_code) - 1 AS dealer_code,
    coalesce(support_calls, 0) AS support_calls
FROM {{clean_customers}}
