-- uses: profile_lines, profile_entries, daily_entries, key_checksums
WITH today AS (
    SELECT uid, rule_id, weight, advs FROM daily_entries WHERE day_id = '2024-03-01'
), users AS (
    SELECT uid, array_to_string(list_sort(list_distinct(flatten(list(ids)))), chr(3)) AS ids,
        bool_or(is_old) AND bool_or(NOT is_old) AS in_increment
    FROM (
        SELECT uid, ids, true AS is_old FROM profile_lines WHERE reason IS NULL
        UNION ALL SELECT uid, [nullif(rule_id, '')], false FROM today
    )
    GROUP BY uid
), summed AS (
    SELECT uid, rule_id, sum(weight)::BIGINT AS weight,
        list_sort(list_distinct(flatten(list(advs)))) AS advs
    FROM (SELECT uid, rule_id, weight, advs FROM profile_entries UNION ALL FROM today)
    GROUP BY uid, rule_id
), listed AS (
    SELECT uid, list({'w': weight, 'id': rule_id, 'advs': advs} ORDER BY rule_id) AS entries
    FROM summed GROUP BY uid
), tag_ids AS (
    SELECT uid, TRY_CAST(piece AS INTEGER) AS tag_id
    FROM (SELECT uid, unnest(string_split(rule_id, ',')) AS piece FROM today) JOIN users USING (uid)
    WHERE in_increment AND uid <> '' AND regexp_full_match(piece, ' *\+?[0-9]+ *')
), coded AS (
    SELECT uid, array_to_string(list_sort(list(DISTINCT ltrim(array_to_string([
        '0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'
            [tag_id // (62 ** place)::BIGINT % 62 + 1]
        FOR place IN [5, 4, 3, 2, 1, 0]], ''), '0'))), ',') AS codes
    FROM tag_ids WHERE tag_id > 0 GROUP BY uid
), records AS (
    SELECT uid, (checksum % 10)::INTEGER AS partition_id,
        '*4' || array_to_string([
            format(E'\r\n${}\r\n{}', strlen(piece), piece)
            FOR piece IN ['setex', uid, '2592000', codes]], '') || chr(13) AS kv
    FROM coded JOIN key_checksums ON store_key = uid
)
SELECT uid, coalesce(ids, '') AS ids, to_json({'tax': coalesce(entries, [])})::VARCHAR AS tax,
    in_increment, kv, partition_id
FROM users LEFT JOIN listed USING (uid) LEFT JOIN records USING (uid)
