SELECT tenant_id,
       created_at::DATE AS created_day,
       count(*) AS n_conversations,
       count(DISTINCT user_id) AS n_users,
       coalesce(sum(n), 0)::BIGINT AS n_messages,
       count(*) FILTER (status = 'escalated') AS n_escalated,
       sum(rating) / nullif(count(rating), 0) AS mean_rating
FROM chats LEFT JOIN (SELECT row_id, count(*) AS n FROM messages GROUP BY ALL) USING (row_id)
WHERE is_last
GROUP BY ALL
