SELECT file_name, risk_level, count(*) AS n_customers, count(*) FILTER (churn = 'Yes') AS n_churned,
    n_churned / n_customers AS churn_rate,
    coalesce(n_churned / nullif(sum(n_churned) OVER (PARTITION BY file_name), 0), 0) AS caught_share
FROM (SELECT * FROM {{full_lists}} QUALIFY rank_no = min(rank_no) OVER (PARTITION BY file_name, customer_id))
JOIN subscribers USING (customer_id)
GROUP BY file_name, risk_level
