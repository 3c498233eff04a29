-- uses: load_records
SELECT channel, partition_id AS old_shard, (checksum % 16)::INTEGER AS new_shard, count(*) AS records,
    count(DISTINCT store_key) AS store_keys, sum(strlen(kv) + 1)::BIGINT AS bytes
FROM load_records WHERE mode = 'whole' AND day_id = '2024-03-10' GROUP BY ALL
