-- $1 / $2, and 0 where that is undefined.
coalesce(($1) / nullif($2, 0), 0)
