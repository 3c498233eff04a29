-- uses: pc_tag_ids
WITH holders AS (
    SELECT TRY_CAST(piece AS INTEGER) AS tag_id, zuid, NULL AS uid,
        updtime > DATE '2024-02-09' AND credit NOT BETWEEN 50 AND 97 AS served
    FROM (SELECT *, unnest(tags) AS piece FROM app_tags_whole)
    WHERE day_id = '2024-03-10' AND length(zuid) = 32 AND regexp_full_match(piece, ' *\+?[0-9]+ *')
    UNION ALL
    SELECT tag_id, NULL, uid, updtime > DATE '2024-02-09'
    FROM pc_tag_ids WHERE mode = 'whole' AND day_id = '2024-03-10'
)
SELECT tag_id, count(DISTINCT zuid) AS app_stored, count(DISTINCT zuid) FILTER (served) AS app_served,
    count(DISTINCT uid) AS pc_stored, count(DISTINCT uid) FILTER (served) AS pc_served
FROM holders WHERE tag_id > 0 GROUP BY tag_id
