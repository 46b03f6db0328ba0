SELECT tenant_id,
       role,
       len(waits) AS n_replies,
       waits[(n_replies * 50 + 99) // 100] AS p50_ms,
       waits[(n_replies * 95 + 99) // 100] AS p95_ms,
       waits[-1] AS max_ms
FROM (
    SELECT tenant_id,
           reply.role,
           list_sort(list((epoch_us(reply.sent_at) - epoch_us(asked.sent_at)) // 1000)) AS waits
    FROM chats
    JOIN messages AS reply USING (row_id)
    JOIN messages AS asked ON asked.row_id = reply.row_id AND asked.position = reply.position - 1
    WHERE is_last
        AND asked.role = 'user'
        AND reply.role IN ('assistant', 'agent')
        AND reply.sent_at >= asked.sent_at
    GROUP BY ALL
)
