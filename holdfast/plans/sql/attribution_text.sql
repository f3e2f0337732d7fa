SELECT customer_id, list(description ORDER BY place)[:5] AS descriptions,
    '该客户流失概率为 ' || {{percent churn_proba}} || '，主要风险因素为：'
        || string_agg(description, '、' ORDER BY place) FILTER (place <= 3) || '。' AS analysis_text
FROM {{described}} JOIN risk_scores USING (customer_id)
GROUP BY customer_id, churn_proba
