SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
    count(*) AS n_customers
FROM subscribers
UNPIVOT (category FOR feature IN (
    multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support,
    streaming_tv, streaming_movies, contract, payment_method
))
GROUP BY feature, category
