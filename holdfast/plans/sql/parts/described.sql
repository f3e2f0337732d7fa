-- Each subscriber's features in words, with their place by contribution.
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY by_importance DESC, feature_no) AS place,
    if(feature LIKE '%_charges', {{number stored}}::VARCHAR, stored) AS shown,
    display_name || CASE
        WHEN shown IS NOT NULL AND feature IN (
            'tenure', 'monthly_charges', 'total_charges', 'contract', 'internet_service', 'payment_method', 'gender'
        ) THEN '：' || shown
        WHEN encoded_value > 0 THEN '（偏高）' WHEN encoded_value < -0.5 THEN '（偏低）' ELSE '（正常）'
    END AS description
FROM {{encoded subscribers customer_id}}
