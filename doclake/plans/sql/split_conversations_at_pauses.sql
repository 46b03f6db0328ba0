WITH timed AS (
    SELECT _id,
           role,
           sent_at,
           sent_at - lag(sent_at) OVER (PARTITION BY _id ORDER BY sent_at) AS pause
    FROM chats JOIN messages USING (row_id)
    WHERE is_last AND sent_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER so_far AS n_pauses
    FROM timed
    WINDOW so_far AS (PARTITION BY _id ORDER BY sent_at)
)
SELECT _id AS conversation_id,
       (n_pauses + 1)::INTEGER AS sitting,
       min(sent_at) AS started_at,
       max(sent_at) AS ended_at,
       count(*) AS n_messages,
       count(*) FILTER (role = 'user') AS n_user_messages
FROM numbered
GROUP BY ALL
