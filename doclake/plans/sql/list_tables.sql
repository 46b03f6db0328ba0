SELECT db_name AS namespace, collection_name AS table_name
FROM server_collections
WHERE is_usable AND n_fields > 0
