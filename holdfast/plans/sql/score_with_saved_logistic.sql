SELECT DISTINCT source_name, line_no, customer_id, linear_proba AS churn_proba, {{level linear_proba}} AS risk_level
FROM {{encoded feed_rows source_name,line_no}}
