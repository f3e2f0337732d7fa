SELECT request_id, customer_id, requested_at, churn_proba, risk_level,
    array_to_string(strategies[:2], chr(10)) AS strategy
FROM {{scored_requests}} JOIN risk_policies USING (risk_level)
