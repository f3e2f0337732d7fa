SELECT customer_id, rank_no, churn_proba, risk_level FROM {{warning_report}} WHERE rank_no <= 20
