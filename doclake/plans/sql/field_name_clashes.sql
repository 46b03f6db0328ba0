SELECT db_name,
       collection_name,
       path,
       translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_path,
       count(DISTINCT row_id) AS n_documents,
       row_number() OVER (spellings ORDER BY n_documents DESC, path) = 1 AS commonest
FROM contents
WHERE db_name IS NOT NULL
GROUP BY db_name, collection_name, path
WINDOW spellings AS (PARTITION BY db_name, collection_name, folded_path)
QUALIFY count(*) OVER spellings > 1
