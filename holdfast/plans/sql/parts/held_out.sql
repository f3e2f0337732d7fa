SELECT model_name, churn_proba, coalesce(churn = 'Yes', false)::INT AS label, (churn_proba > 0.5)::INT AS predicted
FROM holdout_scores JOIN subscribers USING (customer_id)
