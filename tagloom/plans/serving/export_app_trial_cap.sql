-- uses: load_records
WITH newest AS (
    SELECT zuid, partition_id, device.updtime, kv
    FROM app_tags_whole AS device JOIN load_records AS record
        ON record.day_id = device.day_id AND store_key = zuid
        AND store_value = coalesce(array_to_string(tags, ','), '')
    WHERE channel = 'app' AND mode = 'whole' AND device.day_id = '2024-03-10' AND len(tags) > 0
        AND device.updtime > DATE '2024-02-09' AND credit NOT BETWEEN 50 AND 97
    QUALIFY row_number() OVER (PARTITION BY zuid ORDER BY device.updtime DESC, kv DESC) = 1
)
SELECT zuid, partition_id,
    row_number() OVER (PARTITION BY partition_id ORDER BY updtime DESC, zuid) AS place, updtime, kv
FROM newest QUALIFY place <= ceil(count(*) OVER () / 12)
