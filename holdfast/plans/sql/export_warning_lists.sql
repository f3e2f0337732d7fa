SELECT unnest(if(risk_level = 'HIGH', ['all', 'high'], ['all'])) AS list_name, rank_no,
    nullif(customer_id, '') AS customer_id, {{percent churn_proba}} AS proba_text, risk_label, strategy,
    report.tenure, report.monthly_charges, nullif(report.contract, '') AS contract,
    nullif(customer_name, '') AS customer_name, nullif(phone, '') AS phone, nullif(address, '') AS address,
    report.churn_reason
FROM {{warning_report}} AS report LEFT JOIN subscribers USING (customer_id)
