SELECT db_name, collection_name, 'job_ran' AS status
FROM server_collections
WHERE is_usable AND n_fields = 0
