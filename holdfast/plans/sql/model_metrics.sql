WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY churn_proba)
        + (count(*) OVER (PARTITION BY model_name, churn_proba) - 1) / 2 AS mean_rank
    FROM {{held_out}}
), counts AS (
    SELECT model_name, count(*) AS n, count(*) FILTER (label = predicted) AS n_right, sum(label) AS n_left,
        sum(predicted) AS n_flagged, sum(label * predicted) AS n_caught, sum(label * mean_rank) AS rank_sum
    FROM ranked GROUP BY model_name
)
SELECT model_name, n AS n_customers, n_right / n AS accuracy,
    {{ratio n_caught n_flagged}} AS precision, {{ratio n_caught n_left}} AS recall,
    {{ratio 2*n_caught n_flagged+n_left}} AS f1,
    (rank_sum - n_left * (n_left + 1) / 2) / nullif(n_left * (n - n_left), 0) AS auc
FROM counts
