SELECT conversation_id,
       user_name,
       plan_name,
       coalesce(n_calls, 0) AS n_calls,
       cost,
       coalesce(n_tickets, 0) AS n_tickets,
       refund::DECIMAL(28, 2) AS refund
FROM (SELECT _id AS conversation_id, user_id, tenant_id FROM chats WHERE is_last)
LEFT JOIN (
    SELECT _id AS user_id, name AS user_name FROM accounts WHERE is_last AND collection = 'users'
) USING (user_id)
LEFT JOIN tenants USING (tenant_id)
LEFT JOIN (
    SELECT conversation_id, count(*) AS n_calls, sum(cost) AS cost
    FROM calls WHERE is_last GROUP BY ALL
) USING (conversation_id)
LEFT JOIN (
    SELECT conversation_id, count(*) AS n_tickets, sum(refund) AS refund
    FROM staged_tickets GROUP BY ALL
) USING (conversation_id)
