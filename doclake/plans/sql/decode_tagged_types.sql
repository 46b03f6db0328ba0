SELECT DISTINCT
       line_id, _id, started_at, latency_ms, score, input_tokens, cost,
       lower(hex(trace)) AS trace_hex,
       tools_ms,
       tools_ended_at,
       coalesce(has_usage, false) AS has_usage
FROM calls
