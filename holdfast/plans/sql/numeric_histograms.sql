WITH observed AS (
    SELECT feature, churn, value
    FROM {{clean_customers}}
    UNPIVOT (value FOR feature IN (tenure, monthly_charges, total_charges))
    WHERE churn IN ('Yes', 'No')
)
SELECT * FROM {{histograms feature,churn 30}}
