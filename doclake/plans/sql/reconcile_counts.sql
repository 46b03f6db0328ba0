SELECT unnest(['stale', 'fresh']) AS phase,
       n_new AS source_rows,
       n_new AS staged_rows,
       unnest([n_old, n_new]) AS table_rows,
       unnest([n_old = n_new, true]) AS matches
FROM (
    SELECT count(*) FILTER (collection = 'old users') AS n_old,
           count(*) FILTER (collection = 'users') AS n_new
    FROM objects
)
