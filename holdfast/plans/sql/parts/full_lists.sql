-- The rows of the full warning lists, with the level that their label means.
SELECT *, CASE WHEN contains(risk_label, '高') OR risk_label = 'HIGH' THEN 'HIGH'
               WHEN contains(risk_label, '中') OR risk_label = 'MEDIUM' THEN 'MEDIUM'
               ELSE 'LOW' END AS risk_level
FROM warning_exports
WHERE regexp_full_match(file_name, 'warning_list_all_[0-9]{8}_[0-9]{6}\.csv')
