WITH old AS (FROM accounts WHERE is_last AND collection = 'old users')
SELECT _id,
       CASE WHEN collection = 'old users' THEN 'kept'
            WHEN _id IN (SELECT _id FROM old) THEN 'updated'
            ELSE 'inserted' END AS action,
       email,
       credit,
       updated_at
FROM accounts
WHERE is_last AND (
    collection = 'old users'
    OR updated_at > (SELECT coalesce(max(updated_at), '-infinity') FROM old)
)
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY collection = 'old users') = 1
