SELECT city, row_number() OVER (PARTITION BY city ORDER BY shown DESC, customer_id)::INT AS call_no, customer_id,
    shown::DOUBLE AS churn_proba, left(phone, 3) || '****' || right(phone, 4) AS masked_phone
FROM (
    SELECT coalesce(city, '(unknown)') AS city, customer_id, {{rounded churn_proba 4}} AS shown, phone
    FROM risk_scores JOIN subscribers USING (customer_id)
    WHERE churn_proba >= 0.55 AND phone != ''
)
QUALIFY call_no <= 10
