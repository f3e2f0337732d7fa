SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY by_importance DESC, feature_no)::INT AS reason_no,
    feature, encoded_value, by_importance AS contribution
FROM {{encoded subscribers customer_id}}
QUALIFY reason_no <= 5
