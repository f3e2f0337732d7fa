WITH scored AS (SELECT * FROM risk_scores LEFT JOIN subscribers USING (customer_id))
SELECT customer_id, spend_weight, reason_weight, composite_score, {{level composite_score}} AS risk_level
FROM {{weighted}}
