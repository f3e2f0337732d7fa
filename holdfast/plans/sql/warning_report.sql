WITH graded AS (
    SELECT customer_id, {{rounded churn_proba 4}} AS shown, {{level churn_proba}} AS risk_level FROM risk_scores
), detailed AS (
    SELECT *, list_filter([
        CASE WHEN monthly_charges > 80 THEN '月租费用偏高' WHEN monthly_charges > 60 THEN '月租费用中等偏高' END
            || '(¥' || {{rounded monthly_charges 0}} || '/月)',
        CASE WHEN tenure < 12 THEN '在网时间较短(' || tenure || '个月)，客户黏性不足'
             WHEN tenure < 24 THEN '在网时间(' || tenure || '个月)，仍处于流失高风险期' END,
        CASE contract WHEN 'Month-to-month' THEN '月付合同，转换成本低，易流失'
                      WHEN 'One year' THEN '年付合同即将到期，需重点关注' END,
        CASE internet_service WHEN 'Fiber optic' THEN '光纤用户对网络质量要求高' WHEN 'No' THEN '无网络服务，增值业务少' END,
        CASE payment_method WHEN 'Electronic check' THEN '电子支票支付，账单拖欠风险较高'
                            WHEN 'Mailed check' THEN '邮寄支票支付，便捷性差' END,
        CASE WHEN shown > 0.7 THEN '流失概率极高，需立即挽留' END
    ], lambda reason: reason IS NOT NULL) AS by_rule
    FROM graded LEFT JOIN subscribers USING (customer_id) JOIN risk_policies USING (risk_level)
)
SELECT customer_id, row_number() OVER (ORDER BY shown DESC, customer_id) AS rank_no, shown::DOUBLE AS churn_proba,
    risk_level, risk_label, array_to_string(strategies[:2], chr(10)) AS strategy, tenure, monthly_charges, contract,
    CASE WHEN {{trimmed churn_reason}} != '' THEN churn_reason
         WHEN by_rule = [] THEN '综合风险因素，需进一步分析'
         ELSE array_to_string(by_rule[:4], '；') END AS churn_reason
FROM detailed
