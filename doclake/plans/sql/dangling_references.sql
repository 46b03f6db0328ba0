WITH links (link, target, _id, missing_id) AS (
    SELECT 'conversation_user', 'users', _id, user_id FROM chats WHERE is_last
    UNION ALL
    SELECT 'conversation_parent', 'conversations', _id, parent_id FROM chats WHERE is_last
    UNION ALL
    SELECT 'call_conversation', 'conversations', _id, conversation_id FROM calls WHERE is_last
    UNION ALL
    SELECT 'ticket_conversation', 'conversations', _id, conversation_id FROM staged_tickets
)
SELECT link, missing_id, count(*) AS n_rows, min(_id) AS first_id
FROM links ANTI JOIN keyed ON collection = target AND keyed._id = missing_id
WHERE missing_id IS NOT NULL
GROUP BY ALL
