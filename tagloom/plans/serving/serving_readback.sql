-- uses: pc_tag_ids, key_checksums
SELECT DISTINCT uid, (30 - (day_id::DATE - updtime)) * 86400 AS ttl_seconds, tag_id,
    (checksum % 10)::INTEGER AS partition_id
FROM pc_tag_ids JOIN key_checksums ON store_key = uid
WHERE mode = 'whole' AND day_id = '2024-03-10' AND updtime > DATE '2024-02-09'
