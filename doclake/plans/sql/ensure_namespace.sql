SELECT db_name AS namespace, count(*) AS n_collections
FROM server_collections
WHERE is_usable
GROUP BY ALL
