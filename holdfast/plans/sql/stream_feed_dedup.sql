SELECT customer_id, source_name, line_no, tenure, contract, monthly_charges, total_charges, churn
FROM {{records}}
WHERE is_kept
