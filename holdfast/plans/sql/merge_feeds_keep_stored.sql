SELECT customer_id, NULL AS source_name, 'kept' AS change, tenure::DOUBLE AS tenure, monthly_charges,
    total_charges, contract, churn, phone
FROM subscribers
UNION ALL
SELECT customer_id, source_name, 'inserted', {{number tenure}}, {{number monthly_charges}},
    total_charges, contract, churn, phone
FROM {{records}} ANTI JOIN subscribers USING (customer_id)
WHERE is_kept AND customer_id IS NOT NULL
