SELECT customer_id, count(*) AS n_records, count(DISTINCT source_name) AS n_sources,
    count(DISTINCT contract) AS n_contracts, count(DISTINCT payment_method) AS n_payment_methods,
    count(DISTINCT outcome) = 2 AS label_conflict, max(outcome) FILTER (is_kept) AS kept_outcome
FROM (
    SELECT *,
        CASE WHEN lower(churn) IN ('yes', '1', 'true') THEN 'left' WHEN churn IS NOT NULL THEN 'stayed' END AS outcome
    FROM {{records}}
)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) > 1
