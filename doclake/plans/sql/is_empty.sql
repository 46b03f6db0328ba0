SELECT db_name, collection_name, n_documents AS source_rows, n_fields = 0 AS is_empty
FROM server_collections
