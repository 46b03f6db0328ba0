WITH paths AS (
    SELECT collection,
           path,
           array_to_string(list_sort(list_distinct(list(nullif(kind, 'null')))), ',') AS kinds,
           count(DISTINCT row_id) AS n
    FROM contents
    GROUP BY ALL
)
SELECT path,
       CASE WHEN old.n IS NULL THEN 'added'
            WHEN new.n IS NULL THEN 'removed'
            WHEN old.kinds != new.kinds THEN 'retyped'
            ELSE 'same' END AS change,
       old.kinds AS old_kinds,
       new.kinds AS new_kinds,
       coalesce(old.n, 0) AS old_documents,
       coalesce(new.n, 0) AS new_documents
FROM (FROM paths WHERE collection = 'old users') AS old
FULL JOIN (FROM paths WHERE collection = 'users') AS new USING (path)
