SELECT collection,
       _id,
       count(*) AS n_documents,
       max(line_id) AS last_line_id,
       CASE WHEN count(DISTINCT id_kind) > 1 THEN 'cast'
            WHEN count(DISTINCT doc) > 1 THEN 'versions'
            ELSE 'repeat' END AS cause
FROM keyed
WHERE collection NOT IN ('calls', 'old users') AND _id IS NOT NULL AND n_copies > 1
GROUP BY collection, _id
