-- The column $1 in standard deviations from its mean.
coalesce(($1 - avg($1) OVER ()) / coalesce(nullif(stddev_pop($1) OVER (), 0), 1), 0)
