-- uses: load_records
WITH moving AS (
    FROM load_records
    WHERE mode = 'whole' AND day_id = '2024-03-10' AND checksum % 16 <> partition_id
)
SELECT 'load' AS step, channel, kv, (checksum % 16)::INTEGER AS partition_id FROM moving
UNION
SELECT 'cleanup', channel, format(E'*2\r\n$3\r\ndel\r\n${}\r\n{}\r', strlen(store_key), store_key),
    partition_id
FROM moving
