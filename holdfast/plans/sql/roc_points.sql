SELECT DISTINCT model_name, churn_proba AS threshold,
    sum(label) OVER downward::BIGINT AS tp, sum(1 - label) OVER downward::BIGINT AS fp,
    tp / nullif(sum(label) OVER model, 0) AS tpr, fp / nullif(sum(1 - label) OVER model, 0) AS fpr
FROM {{held_out}}
WINDOW model AS (PARTITION BY model_name), downward AS (PARTITION BY model_name ORDER BY churn_proba DESC)
