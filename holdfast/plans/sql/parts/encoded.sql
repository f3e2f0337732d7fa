-- The distinct rows of the table $1, once per feature of the saved model. $2 identifies a row.
WITH cells AS (
    SELECT * EXCLUDE (fields), fields ->> feature AS stored
    FROM (
        SELECT *, to_json(source) AS fields, unnest(json_keys(fields)) AS feature
        FROM (SELECT DISTINCT * FROM $1) AS source
    )
    JOIN model_features USING (feature)
), encoded AS (
    SELECT *, coalesce(CASE feature_kind
        WHEN 'binary' THEN (stored IN ('Yes', 'Male'))::DOUBLE
        WHEN 'category' THEN list_position(categories, stored) - 1
        ELSE ({{number stored}} - center) / spread
    END, 0) AS encoded_value
    FROM cells
)
SELECT *,
    list_sum(list(coefficient * encoded_value) OVER own) AS margin,
    1 / (1 + exp(-margin)) AS linear_proba,
    abs(linear_proba - 1 / (1 + exp(-(margin - coefficient * encoded_value)))) AS by_zeroing,
    importance * (1 + abs(encoded_value)) AS by_importance,
    bool_and(stored IS NOT NULL) OVER own AS is_complete
FROM encoded
WINDOW own AS (PARTITION BY $2 ORDER BY feature_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
