-- uses: latest_pc_records
SELECT store_key AS uid,
    CASE WHEN earlier.kv IS NULL THEN 'added' WHEN later.kv IS NULL THEN 'removed' ELSE 'changed' END
        AS outcome,
    coalesce(later.kv, format(E'*2\r\n$3\r\ndel\r\n${}\r\n{}\r', strlen(store_key), store_key)) AS kv,
    coalesce(later.partition_id, earlier.partition_id) AS partition_id
FROM (FROM latest_pc_records WHERE day_id = '2024-03-03') AS earlier
FULL JOIN (FROM latest_pc_records WHERE day_id = '2024-03-10') AS later USING (store_key)
WHERE earlier.store_value IS DISTINCT FROM later.store_value OR earlier.updtime <> later.updtime
