WITH paths AS (
    SELECT db_name,
           collection_name,
           path,
           list_sort(list_distinct(list(nullif(kind, 'null')))) AS kinds,
           count(nullif(kind, 'null')) AS n_values,
           bool_or(kind = 'object' AND as_id != '{}') AS has_members
    FROM contents
    WHERE db_name IS NOT NULL
    GROUP BY ALL
),
typed AS (
    SELECT db_name,
           collection_name,
           path,
           CASE WHEN kinds = [] THEN 'string'
                WHEN kinds IN (['boolean'], ['binary'], ['array']) THEN kinds[1]
                WHEN kinds = ['date'] THEN 'timestamp'
                WHEN kinds = ['object'] AND has_members THEN 'struct'
                WHEN kinds = ['integer'] THEN 'bigint'
                WHEN kinds <@ ['integer', 'decimal'] THEN 'decimal'
                WHEN kinds <@ ['integer', 'decimal', 'double'] THEN 'double'
                ELSE 'string' END AS data_type,
           n_values
    FROM paths
)
SELECT * FROM typed AS below
ANTI JOIN typed AS above
    ON (above.db_name, above.collection_name) = (below.db_name, below.collection_name)
    AND above.data_type = 'string'
    AND (starts_with(below.path, above.path || '.') OR starts_with(below.path, above.path || '[]'))
