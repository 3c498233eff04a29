-- uses: store_expected_state, actions
WITH stores AS (
    SELECT DISTINCT serving_site, partition_id FROM serving_sites WHERE channel = 'pc'
), due AS (
    SELECT serving_site, partition_id, uid AS store_key, store_value AS due_value,
        (expires_on - DATE '2024-03-15') * 86400 AS due_ttl
    FROM stores JOIN store_expected_state USING (partition_id)
    WHERE uid NOT IN (SELECT uid FROM actions WHERE action_type = 9)
), seen AS (
    SELECT * FROM store_dump JOIN stores USING (serving_site, partition_id)
    WHERE store_key IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY serving_site, partition_id, store_key)
), judged AS (
    SELECT *, CASE
        WHEN line_no IS NULL THEN 'missing'
        WHEN due_value IS NULL THEN 'surplus'
        WHEN store_value IS NULL
            OR NOT list_has_all(string_split(store_value, ','), string_split(due_value, ','))
            OR NOT list_has_all(string_split(due_value, ','), string_split(store_value, ','))
            THEN 'wrong_value'
        WHEN ttl_seconds IS NULL OR abs(ttl_seconds::HUGEINT - due_ttl) >= 86400 THEN 'wrong_ttl'
    END AS finding, CASE WHEN due_value IS NULL THEN ['del', store_key]
        ELSE ['setex', store_key, due_ttl::VARCHAR, due_value] END AS pieces
    FROM due FULL JOIN seen USING (serving_site, partition_id, store_key)
)
SELECT serving_site, partition_id, store_key, finding, '*' || len(pieces) || array_to_string([
    format(E'\r\n${}\r\n{}', strlen(piece), piece) FOR piece IN pieces], '') || chr(13) AS kv
FROM judged WHERE finding IS NOT NULL
