SELECT tenant_id,
       row_number() OVER (PARTITION BY tenant_id ORDER BY sha256(_id), _id)::INTEGER AS position,
       _id,
       status,
       created_at
FROM chats
WHERE is_last
QUALIFY position <= 10
