SELECT source_name, line_no, customer_id, list(encoded_value ORDER BY feature_no) AS features
FROM {{encoded feed_rows source_name,line_no}}
GROUP BY ALL
