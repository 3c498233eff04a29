-- uses: log_documents, actions
WITH members AS (
    SELECT line_no, member.key AS field, member.type
    FROM log_documents, json_each(document) AS member
    UNION ALL
    SELECT line_no, 'others.' || member.key, member.type
    FROM log_documents, json_each(document, '$.others') AS member
    WHERE json_type(document, '$.others') = 'OBJECT'
), versions AS (
    SELECT line_no, version, count(*) OVER (PARTITION BY version) AS total FROM actions
)
SELECT version, field,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(DISTINCT line_no) AS actions,
    count(DISTINCT line_no) / any_value(total) AS share
FROM members JOIN versions USING (line_no)
GROUP BY ALL
