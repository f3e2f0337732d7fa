WITH located AS (
    SELECT coalesce(province, '(unknown)') AS own_province, coalesce(city, '(unknown)') AS own_city,
        coalesce(monthly_charges, 0) AS charges, churn_proba, unnest(['city', 'province', 'total']) AS scope
    FROM risk_scores JOIN subscribers USING (customer_id)
)
SELECT scope, if(scope = 'total', 'ALL', own_province) AS province, if(scope = 'city', own_city, 'ALL') AS city,
    count(*) AS n_customers, count(*) FILTER (churn_proba >= 0.55) AS n_high,
    sum(charges) AS monthly_revenue, sum(churn_proba * charges) AS revenue_at_risk
FROM located
GROUP BY ALL
