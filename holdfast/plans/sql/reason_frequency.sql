WITH pieces AS (
    SELECT customer_id, risk_level, n_level, unnest(regexp_split_to_array(churn_reason, '[；、]')) AS piece
    FROM (SELECT *, count(*) OVER (PARTITION BY risk_level) AS n_level FROM {{warning_report}})
)
SELECT risk_level, regexp_replace({{trimmed piece}}, '[0-9]+', '#', 'g') AS reason,
    count(DISTINCT customer_id) AS n_customers, n_customers / n_level AS share,
    row_number() OVER (PARTITION BY risk_level ORDER BY n_customers DESC, reason) AS rank_no
FROM pieces
WHERE reason != ''
GROUP BY risk_level, reason, n_level
