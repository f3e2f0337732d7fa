SELECT {{level linear_proba}} AS risk_level, feature, avg(by_zeroing) AS avg_contribution,
    count(*) FILTER (place = 1) AS n_first, count(*) FILTER (place <= 5) AS n_top5
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY by_zeroing DESC, feature_no) AS place
    FROM {{encoded subscribers customer_id}}
)
GROUP BY ALL
