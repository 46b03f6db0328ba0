SELECT _id AS conversation_id, position, tenant_id, role, text, sent_at, tokens, n_attachments
FROM chats JOIN messages USING (row_id)
WHERE is_last
