SELECT coalesce(churn = 'Yes', false)::INT AS label, count(*) AS n_customers,
    n_customers / sum(n_customers) OVER () AS share,
    sum(n_customers) OVER () / (count(*) OVER () * n_customers) AS class_weight
FROM subscribers
GROUP BY label
