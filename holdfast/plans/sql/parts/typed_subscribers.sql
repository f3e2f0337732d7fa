SELECT * REPLACE (
    senior_citizen::DOUBLE AS senior_citizen, tenure::DOUBLE AS tenure,
    {{number total_charges}} AS total_charges, support_calls::DOUBLE AS support_calls
)
FROM subscribers
