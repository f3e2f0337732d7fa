SELECT risk_level, count(shown) AS n_customers,
    coalesce(n_customers / (SELECT nullif(count(*), 0) FROM risk_scores), 0) AS share,
    coalesce(avg(shown), 0) AS avg_proba
FROM (SELECT * FROM {{levels}} UNION ALL SELECT 'ALL')
LEFT JOIN (
    SELECT unnest([{{level churn_proba}}, 'ALL']) AS risk_level, {{rounded churn_proba 4}} AS shown FROM risk_scores
) USING (risk_level)
GROUP BY risk_level
