SELECT DISTINCT
       line_id, tenant_id, timezone('UTC', received_at) AS received_at, _id, started_at, model, cost
FROM calls
