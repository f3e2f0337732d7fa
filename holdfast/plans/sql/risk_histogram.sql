WITH observed AS (
    SELECT {{level churn_proba}} AS risk_level, {{rounded churn_proba 4}}::DOUBLE AS value FROM risk_scores
)
SELECT * EXCLUDE (density) FROM {{histograms risk_level 20}}
