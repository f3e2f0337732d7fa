-- The complete requests, scored by the saved linear model.
SELECT request_id, customer_id, requested_at, linear_proba AS churn_proba, {{level linear_proba}} AS risk_level,
    list(feature ORDER BY by_zeroing DESC, feature_no)[:5] AS top_features
FROM {{encoded score_requests request_id}}
WHERE is_complete
GROUP BY ALL
