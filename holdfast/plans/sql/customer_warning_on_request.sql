SELECT request_id, customer_id, {{rounded churn_proba 4}}::DOUBLE AS churn_proba, risk_level, risk_label,
    strategies, top_features
FROM {{scored_requests}} JOIN risk_policies USING (risk_level)
