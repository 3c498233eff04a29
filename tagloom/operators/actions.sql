-- Every action with its typed fields and the columns derived from them.
-- uses: log_documents
WITH extracted AS (
    SELECT line_no, day_id, line,
        [CASE WHEN json_type(field) = 'VARCHAR' THEN field ->> '$' ELSE '' END
            FOR field IN json_extract(document, [
                '$.version', '$.uid', '$.sid', '$.sessionid', '$.url', '$.userAgent', '$.ip',
                '$.others.tid', '$.others.ms', '$.others.ref', '$.others.title', '$.others.bfs'
            ])] AS texts,
        [CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(field AS BIGINT) END
            FOR field IN json_extract(document, ['$.type', '$.isNew', '$.serverTime'])] AS numbers
    FROM log_documents
)
SELECT line_no, day_id, line,
    texts[1] AS version, texts[2] AS uid, texts[3] AS sid, texts[4] AS session_id,
    texts[5] AS url, texts[6] AS user_agent, texts[7] AS ip, texts[8] AS tid, texts[9] AS ms,
    texts[10] AS ref, texts[11] AS title, texts[12] AS bfs,
    numbers[1] AS action_type, numbers[2] AS is_new, numbers[3] AS server_time,
    regexp_extract(url, '^[^?#]*') AS page,
    CASE WHEN server_time BETWEEN 1000000000 AND 9999999999 THEN server_time END AS event_time,
    DATE '1970-01-01' + (event_time // 86400)::INTEGER AS event_day
FROM extracted
