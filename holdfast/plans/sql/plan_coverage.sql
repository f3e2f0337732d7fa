WITH calls AS (
    SELECT customer_id, count(*) AS n_calls, count(*) FILTER (
        http_status = 200
        AND json_type(if(json_valid(reply_body), reply_body, NULL), '$.choices[0].message.content') = 'VARCHAR'
    ) AS n_usable
    FROM (SELECT DISTINCT * FROM plan_replies)
    GROUP BY customer_id
)
SELECT risk_level, count(customer_id) AS n_customers, count(*) FILTER (n_usable > 0) AS n_with_plan,
    count(*) FILTER (n_usable = 0) AS n_fallback, count(customer_id) - count(n_calls) AS n_never_asked,
    coalesce(sum(n_calls), 0)::BIGINT AS n_replies, coalesce(sum(n_calls - n_usable), 0)::BIGINT AS n_failed
FROM {{levels}}
LEFT JOIN (SELECT customer_id, {{level churn_proba}} AS risk_level FROM risk_scores) USING (risk_level)
LEFT JOIN calls USING (customer_id)
GROUP BY risk_level
