SELECT _id, line_id, tenant_id, status, rating, updated_at, n_copies FROM chats WHERE is_last
