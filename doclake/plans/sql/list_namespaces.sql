SELECT DISTINCT db_name AS namespace FROM server_collections WHERE is_usable AND n_fields > 0
