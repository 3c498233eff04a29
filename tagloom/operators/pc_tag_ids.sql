-- Every tag id of every browser row, with its base 62 code.
WITH pieces AS (
    SELECT 'incr' AS mode, day_id, uid, NULL::DATE AS updtime, unnest(string_split(tags, ',')) AS piece
    FROM pc_tags_incr
    UNION ALL
    SELECT 'whole', day_id, uid, updtime, unnest(string_split(tags, ',')) FROM pc_tags_whole
), numbered AS (
    SELECT * EXCLUDE (piece), TRY_CAST(piece AS INTEGER) AS tag_id
    FROM pieces WHERE uid <> '' AND regexp_full_match(piece, ' *\+?[0-9]+ *')
)
SELECT *, ltrim(array_to_string([
    '0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'
        [tag_id // (62 ** place)::BIGINT % 62 + 1]
    FOR place IN [5, 4, 3, 2, 1, 0]], ''), '0') AS code
FROM numbered WHERE tag_id > 0
