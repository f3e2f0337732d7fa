SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY by_zeroing DESC, feature_no)::INT AS reason_no,
    feature, by_zeroing AS contribution, linear_proba AS churn_proba
FROM {{encoded subscribers customer_id}}
QUALIFY reason_no <= 5
