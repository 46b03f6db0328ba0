SELECT (3 - bit_count(grouping(call_month, tenant_id, model)))::INTEGER AS level,
       call_month,
       tenant_id,
       model,
       count(*) AS n_calls,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       coalesce(sum(cost), 0) AS cost
FROM (SELECT *, date_trunc('month', started_at)::DATE AS call_month FROM calls WHERE is_last)
GROUP BY ROLLUP (call_month, tenant_id, model)
HAVING count(*) > 0
