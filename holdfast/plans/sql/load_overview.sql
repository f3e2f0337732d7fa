SELECT count(DISTINCT source_name) AS n_sources, count(*) AS n_records,
    count(*) FILTER (is_kept) AS n_customers, n_records - n_customers AS n_removed,
    count(*) FILTER (is_kept AND lower(churn) IN ('yes', '1', 'true')) / nullif(n_customers, 0) AS churn_rate,
    count(*) FILTER (is_kept AND churn = 'Yes') / nullif(n_customers, 0) AS strict_churn_rate
FROM {{records}}
