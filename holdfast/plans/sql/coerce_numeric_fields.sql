SELECT source_name, line_no, customer_id,
    numbers[1] AS senior_citizen, numbers[2] AS tenure, numbers[3] AS monthly_charges, numbers[4] AS total_charges,
    (list_count(texts) - list_count(numbers))::INT AS n_unreadable
FROM (
    SELECT source_name, line_no, customer_id, [senior_citizen, tenure, monthly_charges, total_charges] AS texts,
        list_transform(texts, lambda field: {{number field}}) AS numbers
    FROM {{records}}
)
