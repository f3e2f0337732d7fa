SELECT model_name, cell[1] AS label, cell[2] AS predicted, count(*) FILTER (cell = own_cell) AS n_customers
FROM (
    SELECT model_name, [label, predicted] AS own_cell, unnest([[0, 0], [0, 1], [1, 0], [1, 1]]) AS cell
    FROM {{held_out}}
)
GROUP BY model_name, cell
