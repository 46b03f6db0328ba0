SELECT date_trunc('hour', started_at) AS hour_start,
       model,
       count(*) AS n_records,
       count(*) FILTER (status IN ('error', 'timeout')) AS n_failed,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens
FROM (SELECT DISTINCT ON (line_id) * FROM calls WHERE started_at IS NOT NULL)
GROUP BY ALL
