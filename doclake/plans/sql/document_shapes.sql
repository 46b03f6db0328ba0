SELECT array_to_string(list_sort(json_keys(doc)), ',') AS shape,
       count(*) AS n_documents,
       count(DISTINCT tenant_id) AS n_tenants,
       min(line_id) AS first_line_id
FROM objects
WHERE collection = 'conversations'
GROUP BY ALL
