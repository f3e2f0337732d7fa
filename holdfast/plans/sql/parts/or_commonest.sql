-- The subscribers' text column $1, with its commonest value in the place of null.
coalesce($1, (SELECT $1 FROM subscribers WHERE $1 IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))
