-- The distinct records of every channel, mode and day.
-- uses: pc_tag_ids, key_checksums
WITH app_rows AS (
    SELECT 'incr' AS mode, day_id, zuid, tags FROM app_tags_incr
    UNION ALL
    SELECT 'whole', day_id, zuid, tags FROM app_tags_whole
    WHERE updtime > day_id::DATE - 30 AND credit NOT BETWEEN 50 AND 97
), records AS (
    SELECT DISTINCT 'app' AS channel, mode, day_id, zuid AS store_key, NULL::DATE AS updtime,
        45 * 86400::BIGINT AS ttl_seconds, coalesce(array_to_string(tags, ','), '') AS store_value
    FROM app_rows WHERE length(zuid) = 32 AND len(tags) > 0
    UNION ALL
    SELECT 'pc', mode, day_id, uid, updtime, (30 - coalesce(day_id::DATE - updtime, 0)) * 86400,
        string_agg(DISTINCT code, ',' ORDER BY code)
    FROM pc_tag_ids WHERE mode = 'incr' OR updtime > day_id::DATE - 30
    GROUP BY mode, day_id, uid, updtime
)
SELECT *, (checksum % 10)::INTEGER AS partition_id,
    '*4' || array_to_string([
        format(E'\r\n${}\r\n{}', strlen(piece), piece)
        FOR piece IN ['setex', store_key, ttl_seconds::VARCHAR, store_value]], '') || chr(13) AS kv
FROM records JOIN key_checksums USING (store_key)
