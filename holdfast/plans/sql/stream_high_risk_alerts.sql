SELECT customer_id, first(request_id ORDER BY requested_at, request_id) AS first_request_id,
    min(requested_at) AS first_high_at, max(requested_at) AS last_high_at,
    count(*) AS n_high, max(churn_proba) AS max_proba
FROM {{scored_requests}}
WHERE customer_id IS NOT NULL AND risk_level = 'HIGH'
GROUP BY customer_id
