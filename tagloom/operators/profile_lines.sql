-- Every stored profile line, typed, with the reason why it is unsound.
WITH fields AS (
    SELECT 'whole' AS origin, line_no, NULL::VARCHAR AS day_id, string_split(line, chr(1)) AS part
    FROM whole_profiles
    UNION ALL
    SELECT 'daily', line_no, day_id, string_split(line, chr(1)) FROM daily_profiles
), documents AS (
    SELECT *, CASE WHEN json_valid(part[3]) THEN part[3]::JSON END AS document FROM fields
), typed AS (
    SELECT *, [{
        'weight': CASE
            WHEN regexp_full_match(entry ->> '$.w', '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND abs(TRY_CAST(entry ->> '$.w' AS DOUBLE)) < 1e12
            THEN trunc((entry ->> '$.w')::DOUBLE)::BIGINT END,
        'rule_id': CASE
            WHEN json_type(entry, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN entry ->> '$.id' END,
        'advs': CASE
            WHEN json_type(entry, '$.advs') = 'ARRAY'
                AND list_has_all(['VARCHAR'], json_type(entry, '$.advs[*]'))
            THEN json_extract_string(entry, '$.advs[*]') END
    } FOR entry IN json_extract(document, '$.tax[*]')] AS entries
    FROM documents
)
SELECT origin, line_no, day_id, part[1] AS uid,
    [id FOR id IN string_split(part[2], chr(3)) IF id <> ''] AS ids, entries,
    CASE
        WHEN len(part) < 3 THEN 'few_fields'
        WHEN json_type(document, '$.tax') IS DISTINCT FROM 'ARRAY' THEN 'bad_json'
        WHEN len([1 FOR e IN entries IF e.weight IS NULL OR e.rule_id IS NULL OR e.advs IS NULL]) > 0
            THEN 'bad_entry'
    END AS reason
FROM typed
