SELECT lower(risk_level) || '_top50' AS list_name, customer_id, rank_no,
    {{percent churn_proba}} AS proba_text, risk_label
FROM {{warning_report}}
QUALIFY row_number() OVER (PARTITION BY risk_level ORDER BY rank_no) <= 50
