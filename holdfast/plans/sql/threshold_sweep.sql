SELECT model_name, threshold_pct, count(*) FILTER (churn_proba >= threshold_pct / 100) AS n_flagged,
    count(*) FILTER (churn_proba >= threshold_pct / 100 AND label = 1) AS n_caught,
    {{ratio n_caught n_flagged}} AS precision, {{ratio n_caught sum(label)}} AS recall,
    {{ratio 2*precision*recall precision+recall}} AS f1
FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM {{held_out}})
GROUP BY model_name, threshold_pct
