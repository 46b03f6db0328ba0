SELECT path,
       kind,
       count(*) AS n_values,
       count(DISTINCT row_id) AS n_documents,
       n_documents / (SELECT count(*) FROM objects WHERE collection = 'conversations') AS share,
       min(line_id) AS first_line_id
FROM contents
WHERE collection = 'conversations'
GROUP BY path, kind
