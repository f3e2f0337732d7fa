SELECT source_name, line_no, row_no, coalesce(customer_id, printf('CUST-TEST-%05d', row_no)) AS customer_id,
    numbered.customer_id IS NULL AS is_default
FROM (SELECT *, row_number() OVER (ORDER BY source_name, line_no) - 1 AS row_no FROM {{records}}) AS numbered
