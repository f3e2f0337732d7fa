WITH counts AS (
    SELECT model_name, class, count(*) FILTER (label = class) AS support,
        count(*) FILTER (predicted = class) AS n_predicted,
        count(*) FILTER (label = class AND predicted = class) AS n_right
    FROM (SELECT *, unnest([0, 1]) AS class FROM {{held_out}})
    GROUP BY ALL
), classes AS (
    SELECT model_name, if(class = 1, 'churn', 'stay') AS row_name,
        {{ratio n_right n_predicted}} AS precision, {{ratio n_right support}} AS recall,
        {{ratio 2*precision*recall precision+recall}} AS f1, support
    FROM counts
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
