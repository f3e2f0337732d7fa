SELECT model_name, metric, score,
    row_number() OVER (PARTITION BY metric ORDER BY score DESC NULLS LAST, model_name DESC)::INT AS rank_no,
    max(score) OVER (PARTITION BY metric) AS best_score
FROM {{model_metrics}}
UNPIVOT INCLUDE NULLS (score FOR metric IN (accuracy, precision, recall, f1, auc))
