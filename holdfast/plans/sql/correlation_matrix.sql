WITH names AS (
    SELECT * FROM unnest(['senior_citizen', 'tenure', 'monthly_charges', 'total_charges', 'support_calls'])
    WITH ORDINALITY AS listed (name, place)
), cells AS (
    SELECT customer_id, name, value
    FROM {{clean_customers}}
    UNPIVOT (value FOR name IN (senior_citizen, tenure, monthly_charges, total_charges, support_calls))
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
    FROM cells AS a JOIN cells AS b USING (customer_id)
    GROUP BY ALL
)
SELECT *
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names AS a JOIN names AS b ON a.place > b.place)
LEFT JOIN measured USING (column_a, column_b)
