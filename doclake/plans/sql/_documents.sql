WITH lines AS (
    SELECT 'conversations' AS collection, * FROM conversation_export
    UNION ALL BY NAME SELECT 'calls' AS collection, * FROM call_feed
    UNION ALL BY NAME SELECT 'users' AS collection, * FROM user_export_new
    UNION ALL BY NAME SELECT 'old users' AS collection, * FROM user_export_old
    UNION ALL BY NAME SELECT db_name || '.' || collection_name AS collection, * FROM server_dump
),
objects AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *
    FROM lines
    WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END
),
nodes AS (
    SELECT objects.* EXCLUDE (doc),
           regexp_replace(replace(fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS path,
           node.path = '$' AS is_top_level,
           TRY_CAST(regexp_extract(fullkey, '\[(\d+)\]', 1) AS INTEGER) AS position,
           value,
           CASE type
               WHEN 'OBJECT' THEN CASE json_keys(value)
                   WHEN ['$oid'] THEN 'objectid'
                   WHEN ['$date'] THEN 'date'
                   WHEN ['$binary'] THEN 'binary'
                   WHEN ['$numberInt'] THEN 'integer'
                   WHEN ['$numberLong'] THEN 'integer'
                   WHEN ['$numberDouble'] THEN 'double'
                   WHEN ['$numberDecimal'] THEN 'decimal'
                   ELSE 'object' END
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'BIGINT' THEN 'integer'
               WHEN 'UBIGINT' THEN 'integer'
               ELSE lower(type) END AS kind,
           coalesce(
               value ->> '/$date/$numberLong',
               value ->> '/$binary/base64',
               (value ->> '$.*')[1],
               value ->> '$'
           ) AS content
    FROM objects, json_tree(doc) AS node
    WHERE fullkey != '$' AND NOT regexp_matches(fullkey, '"\$(oid|date|binary|number\w+)"')
),
-- One row per value of any document, with a column for each way of reading it.
contents AS MATERIALIZED (
    SELECT * EXCLUDE (value, content),
           CASE WHEN kind = 'string' THEN content END AS as_string,
           CASE WHEN kind = 'boolean' THEN content = 'true' END AS as_boolean,
           CASE WHEN kind = 'integer' THEN TRY_CAST(content AS BIGINT) END AS as_integer,
           CASE WHEN kind = 'double' THEN TRY_CAST(content AS DOUBLE)
                ELSE as_integer END AS as_double,
           CASE WHEN kind = 'decimal' THEN TRY_CAST(content AS DECIMAL(38, 18))
                ELSE as_integer END AS as_decimal,
           CASE WHEN kind = 'binary' THEN TRY(from_base64(content)) END AS as_binary,
           CASE WHEN kind = 'date' THEN coalesce(
               epoch_ms(TRY_CAST(content AS BIGINT)),
               make_timestamp(epoch_us(TRY_CAST(content AS TIMESTAMPTZ)))
           ) END AS as_date,
           CASE kind
               WHEN 'null' THEN NULL
               WHEN 'string' THEN content
               WHEN 'integer' THEN as_integer::VARCHAR
               WHEN 'objectid' THEN nullif(regexp_extract(content, '^[0-9a-fA-F]{24}$'), '')
               ELSE json_normalize(value) END AS as_id
    FROM nodes
),
keyed AS (
    SELECT objects.*,
           id.as_id AS _id,
           coalesce(id.kind, 'absent') AS id_kind,
           count(*) OVER (PARTITION BY objects.collection, id.as_id) AS n_copies,
           id.as_id IS NOT NULL AND row_number() OVER (
               PARTITION BY objects.collection, id.as_id ORDER BY objects.line_id DESC
           ) = 1 AS is_last
    FROM objects LEFT JOIN contents AS id ON id.row_id = objects.row_id AND id.path = '_id'
),
chats AS (
    SELECT * FROM keyed LEFT JOIN (
        SELECT row_id,
               max(as_id) FILTER (path = 'user_id') AS user_id,
               max(as_id) FILTER (path = 'parent_id') AS parent_id,
               max(as_string) FILTER (path = 'status') AS status,
               max(as_integer) FILTER (path = 'rating') AS rating,
               max(as_date) FILTER (path = 'created_at') AS created_at,
               max(as_date) FILTER (path = 'updated_at') AS updated_at
        FROM contents GROUP BY row_id
    ) USING (row_id)
    WHERE collection = 'conversations'
),
messages AS (
    SELECT row_id,
           position,
           max(as_string) FILTER (path = 'messages[].role') AS role,
           max(as_string) FILTER (path = 'messages[].text') AS text,
           max(as_date) FILTER (path = 'messages[].sent_at') AS sent_at,
           max(as_integer) FILTER (path = 'messages[].tokens') AS tokens,
           count(*) FILTER (path = 'messages[].attachments[]')::INTEGER AS n_attachments
    FROM contents
    WHERE collection = 'conversations' AND starts_with(path, 'messages[]')
    GROUP BY row_id, position
),
calls AS (
    SELECT * FROM keyed LEFT JOIN (
        SELECT row_id,
               max(as_id) FILTER (path = 'conversation_id') AS conversation_id,
               max(as_date) FILTER (path = 'started_at') AS started_at,
               max(as_string) FILTER (path = 'model') AS model,
               max(as_string) FILTER (path = 'status') AS status,
               max(as_double) FILTER (path = 'latency_ms') AS latency_ms,
               max(as_double) FILTER (path = 'score') AS score,
               max(as_decimal) FILTER (path = 'cost') AS cost,
               max(as_binary) FILTER (path = 'trace') AS trace,
               max(as_boolean) FILTER (path = 'streamed') AS streamed,
               max(as_integer) FILTER (path = 'usage.input_tokens') AS input_tokens,
               max(as_integer) FILTER (path = 'usage.output_tokens') AS output_tokens,
               sum(as_integer) FILTER (path = 'tools[].ms')::BIGINT AS tools_ms,
               max(as_date) FILTER (path = 'tools[].ended_at') AS tools_ended_at,
               bool_or(path = 'usage' AND kind = 'object') AS has_usage
        FROM contents GROUP BY row_id
    ) USING (row_id)
    WHERE collection = 'calls'
),
accounts AS (
    SELECT * FROM keyed LEFT JOIN (
        SELECT row_id,
               max(as_string) FILTER (path = 'name') AS name,
               max(as_string) FILTER (path = 'email') AS email,
               max(as_date) FILTER (path = 'signup_at') AS signup_at,
               max(as_date) FILTER (path = 'updated_at') AS updated_at,
               max(as_boolean) FILTER (path = 'verified') AS verified,
               max(as_double) FILTER (path = 'credit') AS credit
        FROM contents GROUP BY row_id
    ) USING (row_id)
    WHERE collection IN ('users', 'old users')
),
server_collections AS (
    SELECT db_name,
           collection_name,
           regexp_full_match(db_name || '/' || collection_name, '[a-z0-9_]+/[a-z0-9_]+') AS is_usable,
           count(row_id) AS n_documents,
           count(doc) - count(row_id) AS n_damaged,
           coalesce(max(n_fields), 0) AS n_fields
    FROM server_dump
    LEFT JOIN (SELECT line_id, row_id FROM objects WHERE db_name IS NOT NULL) USING (line_id)
    LEFT JOIN (
        SELECT db_name, collection_name, count(DISTINCT path) AS n_fields
        FROM contents WHERE is_top_level GROUP BY ALL
    ) USING (db_name, collection_name)
    GROUP BY db_name, collection_name
),
ticket_summaries AS (
    SELECT _id,
           subject,
           timezone('UTC', opened_at) AS opened_at,
           refund,
           assignee.team AS team,
           len(history) AS n_history,
           lower(hex(digest)) AS digest_hex
    FROM staged_tickets
)
