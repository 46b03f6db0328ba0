SELECT _id,
       status,
       created_at,
       count(position) AS n_messages,
       coalesce(sum(length(text)), 0)::BIGINT AS n_chars,
       max(sent_at) AS last_sent_at
FROM chats LEFT JOIN messages USING (row_id)
GROUP BY row_id, _id, status, created_at
