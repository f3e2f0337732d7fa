SELECT feature, category, {{level churn_proba}} AS risk_level, count(*) AS n_customers,
    n_customers / sum(n_customers) OVER (PARTITION BY feature, category) AS level_share,
    avg(churn_proba) AS avg_proba, count(*) FILTER (churn = 'Yes') / n_customers AS churn_rate
FROM (SELECT * FROM risk_scores JOIN subscribers USING (customer_id))
UNPIVOT (category FOR feature IN (contract, internet_service, payment_method, gender))
GROUP BY feature, category, risk_level
