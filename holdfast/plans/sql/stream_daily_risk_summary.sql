SELECT requested_at::DATE AS request_date, risk_level, count(*) AS n_requests, avg(churn_proba) AS avg_proba
FROM {{scored_requests}}
GROUP BY ALL
