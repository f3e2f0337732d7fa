WITH files AS (
    SELECT file_name, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
        try_strptime(regexp_extract(file_name, '_([0-9]{8}_[0-9]{6})\.csv$', 1), '%Y%m%d_%H%M%S') AS exported_at,
        CASE WHEN exported_at IS NOT NULL THEN left(file_name, -20) END AS export_kind
    FROM (SELECT file_name, customer_id FROM warning_exports UNION ALL SELECT file_name, customer_id FROM plan_exports)
    GROUP BY file_name
)
SELECT file_name, export_kind, exported_at, n_rows, n_customers,
    coalesce(exported_at = max(exported_at) OVER (PARTITION BY export_kind), false) AS is_newest
FROM files
