WITH lines AS (
    SELECT customer_id,
        string_agg('  - ' || display_name || ': ' || shown, chr(10) ORDER BY field_no) FILTER (field_no > 0) AS fields,
        string_agg('  ' || place || '. ' || description || '（贡献度: ' || {{rounded by_importance 4}} || '）',
            chr(10) ORDER BY place) FILTER (place <= 5) AS reasons
    FROM (
        SELECT *, list_position([
            'tenure', 'monthly_charges', 'contract', 'internet_service', 'payment_method',
            'online_security', 'tech_support'
        ], feature) AS field_no
        FROM {{described}}
    )
    GROUP BY customer_id
)
SELECT customer_id, concat_ws(chr(10),
    '客户ID: ' || customer_id, '流失概率: ' || {{percent churn_proba}} || '  风险等级: [高风险]', '',
    '客户基本信息:', coalesce(fields, ''), '',
    '流失风险因素分析（模型归因）:', reasons, '',
    '分析摘要: ' || analysis_text, '',
    '请生成针对该客户的个性化挽留方案：'
) AS prompt
FROM lines JOIN risk_scores USING (customer_id) JOIN {{attribution_text}} USING (customer_id)
WHERE churn_proba >= 0.55
