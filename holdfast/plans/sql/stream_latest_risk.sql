SELECT customer_id, request_id, requested_at, churn_proba, risk_level
FROM {{scored_requests}}
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1
