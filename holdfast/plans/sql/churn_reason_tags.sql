SELECT customer_id,
    CASE WHEN churn IS DISTINCT FROM 'Yes' THEN '' WHEN tags = [] THEN '其他原因'
         ELSE array_to_string(tags[:3], '、') END AS reason_tags
FROM (
    SELECT *, list_filter([
        CASE WHEN contract = 'Month-to-month' THEN '合同到期未续约' END,
        CASE WHEN monthly_charges > 80 THEN '月租费用过高' END,
        CASE WHEN internet_service = 'Fiber optic' THEN '网络质量不稳定' END,
        CASE WHEN tech_support = 'No' THEN '缺少技术支持服务' END,
        CASE WHEN internet_service = 'No' THEN NULL WHEN online_security = 'No' THEN '缺少网络安全服务' END,
        CASE WHEN internet_service = 'No' THEN NULL WHEN device_protection = 'No' THEN '缺少设备保护服务' END
    ], lambda tag: tag IS NOT NULL) AS tags
    FROM subscribers
)
