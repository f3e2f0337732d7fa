SELECT customer_id, NULL AS source_name, 'kept' AS change, tenure::DOUBLE AS tenure, monthly_charges,
    total_charges, contract, churn, phone
FROM subscribers ANTI JOIN feed_rows USING (customer_id)
UNION ALL
SELECT customer_id, source_name, if(customer_id IN (SELECT customer_id FROM subscribers), 'updated', 'inserted'),
    {{number tenure}}, {{number monthly_charges}}, total_charges, contract, churn, phone
FROM feed_rows
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_name DESC, line_no) = 1
