WITH RECURSIVE cells AS MATERIALIZED (
    SELECT customer_id, feature_no, encoded_value FROM {{encoded subscribers customer_id}}
), visits AS (
    SELECT customer_id, unnest((SELECT list(DISTINCT tree_no) FROM forest_nodes)) AS tree_no, 0::BIGINT AS node_no
    FROM subscribers
    UNION ALL
    SELECT customer_id, tree_no, if(encoded_value <= threshold, left_no, right_no)
    FROM visits JOIN forest_nodes USING (tree_no, node_no) JOIN cells USING (customer_id, feature_no)
    WHERE NOT is_leaf
), scores AS (
    SELECT customer_id, avg(churn_share) AS churn_proba
    FROM visits JOIN forest_nodes USING (tree_no, node_no)
    WHERE is_leaf
    GROUP BY customer_id
)
SELECT customer_id, row_number() OVER (ORDER BY {{rounded churn_proba 4}} DESC, customer_id) AS rank_no,
    churn_proba, {{level churn_proba}} AS risk_level,
    (SELECT array_to_string(list(display_name ORDER BY importance DESC, feature_no)[:5], ' | ') FROM model_features)
        AS top_risk_factors
FROM scores
