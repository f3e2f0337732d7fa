SELECT feature, category, count(*) AS n_customers, count(*) FILTER (churn = 'Yes') AS n_churned,
    n_churned / n_customers AS churn_rate,
    row_number() OVER (PARTITION BY feature ORDER BY churn_rate DESC, category)::INT AS rank_no
FROM {{clean_customers}}
UNPIVOT (category FOR feature IN (contract, internet_service, payment_method, gender))
GROUP BY feature, category
