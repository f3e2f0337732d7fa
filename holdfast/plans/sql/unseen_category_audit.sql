SELECT feature, stored AS category, count(*) AS n_requests,
    n_requests / (SELECT count(DISTINCT request_id) FROM score_requests) AS share, min(requested_at) AS first_seen
FROM {{encoded score_requests request_id}}
WHERE feature_kind = 'binary' AND stored NOT IN ('Yes', 'No', 'Male', 'Female')
   OR feature_kind = 'category' AND NOT list_contains(categories, stored)
GROUP BY feature, stored
