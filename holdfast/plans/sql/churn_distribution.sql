SELECT churn, count(*) AS n_customers, n_customers / sum(n_customers) OVER () AS share
FROM {{clean_customers}}
WHERE churn IS NOT NULL
GROUP BY churn
