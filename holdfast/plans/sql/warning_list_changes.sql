WITH listed AS (
    SELECT *, dense_rank() OVER (ORDER BY file_name DESC) AS age,
        list_position(['LOW', 'MEDIUM', 'HIGH'], risk_level) AS severity
    FROM {{full_lists}}
    QUALIFY customer_id IS NOT NULL AND rank_no = min(rank_no) OVER (PARTITION BY file_name, customer_id)
)
SELECT customer_id, earlier.rank_no AS old_rank, earlier.risk_level AS old_level,
    later.rank_no AS new_rank, later.risk_level AS new_level,
    CASE WHEN old_rank IS NULL THEN 'new' WHEN new_rank IS NULL THEN 'gone'
         WHEN later.severity > earlier.severity THEN 'up' WHEN later.severity < earlier.severity THEN 'down'
         ELSE 'same' END AS movement
FROM (SELECT * FROM listed WHERE age = 2) AS earlier
FULL JOIN (SELECT * FROM listed WHERE age = 1) AS later USING (customer_id)
