-- uses: load_records
WITH shards AS (
    SELECT mode, channel, unnest(range(10))::INTEGER AS partition_id
    FROM (VALUES ('incr', 'app'), ('incr', 'pc'), ('whole', 'app'), ('whole', 'pc')) AS t(mode, channel)
)
SELECT mode, channel, partition_id, count(kv) AS records, count(DISTINCT store_key) AS store_keys,
    coalesce(sum(strlen(kv) + 1), 0)::BIGINT AS bytes, count(kv) > 70000000 AS over_capacity
FROM shards
LEFT JOIN (FROM load_records WHERE day_id = '2024-03-10') USING (mode, channel, partition_id)
GROUP BY mode, channel, partition_id
