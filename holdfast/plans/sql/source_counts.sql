SELECT source_name, count(*) AS n_records, count(*) FILTER (is_kept) AS n_kept, n_records - n_kept AS n_dropped,
    row_number() OVER (ORDER BY n_kept DESC, source_name) AS rank_no
FROM {{records}}
GROUP BY source_name
