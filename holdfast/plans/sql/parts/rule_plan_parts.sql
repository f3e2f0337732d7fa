-- What a rule plan is made of. How its text is laid out is not stated here.
SELECT customer_id, risk_level,
    list_filter(list_transform(string_split(report.churn_reason, '；'), lambda piece: {{trimmed piece}}),
        lambda piece: piece != '') AS reasons,
    CASE WHEN phone != '' THEN left(phone, 3) || '****' || right(phone, 4) END AS masked_phone,
    list_filter([
        CASE WHEN report.monthly_charges > 80 THEN '针对性优惠' END,
        CASE WHEN report.tenure < 12 THEN '新客关怀' WHEN report.tenure < 24 THEN '成长激励' END,
        CASE WHEN report.contract = 'Month-to-month' THEN '合同升级' END,
        CASE WHEN internet_service = 'Fiber optic' THEN '网络质量保障' END,
        CASE WHEN phone != '' THEN '短信关怀' END
    ], lambda measure: measure IS NOT NULL) AS measures,
    strategies[:4] AS strategies
FROM {{warning_report}} AS report LEFT JOIN subscribers USING (customer_id) JOIN risk_policies USING (risk_level)
