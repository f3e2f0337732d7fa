-- The warning report with customers graded by composite score.
WITH scored AS (
    SELECT customer_id, rank_no, report.churn_proba AS shown, risk_scores.churn_proba, monthly_charges, churn_reason
    FROM {{warning_report}} AS report JOIN risk_scores USING (customer_id)
)
SELECT customer_id, rank_no, shown AS churn_proba, composite_score, risk_level, risk_label,
    array_to_string(strategies[:2], chr(10)) AS strategy, churn_reason
FROM (SELECT *, {{level composite_score}} AS risk_level FROM {{weighted}}) JOIN risk_policies USING (risk_level)
