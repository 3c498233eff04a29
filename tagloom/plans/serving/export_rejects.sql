WITH tested AS (
    SELECT table_name, zuid AS store_key, length(zuid) = 32 AS has_key, len(tags) > 0 AS has_tags,
        updtime, credit
    FROM (
        SELECT 'app_tags_incr' AS table_name, * FROM app_tags_incr
        UNION ALL BY NAME SELECT 'app_tags_whole' AS table_name, * FROM app_tags_whole
    )
    WHERE day_id = '2024-03-10'
    UNION ALL
    SELECT table_name, uid, uid <> '',
        len([1 FOR piece IN string_split(tags, ',')
            IF regexp_full_match(piece, ' *\+?[0-9]+ *') AND TRY_CAST(piece AS INTEGER) > 0]) > 0,
        updtime, NULL
    FROM (
        SELECT 'pc_tags_incr' AS table_name, * FROM pc_tags_incr
        UNION ALL BY NAME SELECT 'pc_tags_whole' AS table_name, * FROM pc_tags_whole
    )
    WHERE day_id = '2024-03-10'
)
SELECT table_name,
    CASE
        WHEN has_key IS NOT TRUE THEN 'bad_key'
        WHEN has_tags IS NOT TRUE THEN 'no_tags'
        WHEN table_name LIKE '%whole' AND (updtime > DATE '2024-02-09') IS NOT TRUE THEN 'stale'
        WHEN table_name = 'app_tags_whole' AND coalesce(credit, 50) BETWEEN 50 AND 97 THEN 'credit'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS input_rows, count(DISTINCT store_key) AS distinct_keys
FROM tested GROUP BY ALL
