-- uses: load_records
WITH summed AS (
    SELECT mode, channel, partition_id, count(*) AS records, sum(strlen(kv) + 1) AS bytes,
        sum(xor(4294967295, list_reduce(
            [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(encode(kv)), '..')],
            lambda crc, byte: list_reduce(
                range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte)),
            4294967295
        ))) % 4294967296 AS checksum
    FROM load_records WHERE day_id = '2024-03-10' GROUP BY mode, channel, partition_id
)
SELECT serving_site, mode, channel, partition_id, coalesce(records, 0) AS records,
    coalesce(bytes, 0)::BIGINT AS bytes, coalesce(checksum, 0)::BIGINT AS checksum
FROM (
    SELECT DISTINCT serving_site, unnest(['incr', 'whole']) AS mode, channel, partition_id
    FROM serving_sites
)
LEFT JOIN summed USING (mode, channel, partition_id)
