-- The delivered records without their copies. `is_kept` marks each customer's first.
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_name, line_no) = 1 AS is_kept
FROM (SELECT DISTINCT * FROM feed_rows)
