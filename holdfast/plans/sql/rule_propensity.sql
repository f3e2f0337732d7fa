SELECT customer_id, score::DOUBLE AS propensity, {{level score}} AS risk_level
FROM (
    SELECT customer_id, least(0.95, greatest(0.02, 0.05
        + if(contract = 'Month-to-month', 0.25, 0) + if(internet_service = 'Fiber optic', 0.10, 0)
        + if(online_security = 'No', 0.08, 0) + if(tech_support = 'No', 0.08, 0)
        + if(monthly_charges > 75, 0.05, 0) - if(tenure > 36, 0.15, 0)
    )) AS score
    FROM subscribers
)
