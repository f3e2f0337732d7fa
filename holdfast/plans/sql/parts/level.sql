-- The risk level of the score $1.
CASE WHEN $1 >= 0.55 THEN 'HIGH' WHEN $1 >= 0.30 THEN 'MEDIUM' ELSE 'LOW' END
