WITH scored AS (
    SELECT risk_scores.churn_proba, monthly_charges, churn_reason
    FROM {{warning_report}} JOIN risk_scores USING (customer_id)
), shifts AS (
    SELECT {{level churn_proba}} AS plain_level, {{level composite_score}} AS composite_level, * FROM {{weighted}}
)
SELECT plain_level, composite_level, count(churn_proba) AS n_customers,
    coalesce(sum(monthly_charges), 0) AS monthly_revenue
FROM (SELECT risk_level AS plain_level, unnest(['HIGH', 'MEDIUM', 'LOW']) AS composite_level FROM {{levels}})
LEFT JOIN shifts USING (plain_level, composite_level)
GROUP BY ALL
