SELECT split_name, label, n AS n_customers
FROM (
    SELECT label, round(0.2 * n_customers)::BIGINT AS test, round(0.3 * n_customers)::BIGINT - test AS val,
        n_customers - test - val AS train
    FROM {{label_balance_weights}}
)
UNPIVOT (n FOR split_name IN (train, val, test))
WHERE n > 0
