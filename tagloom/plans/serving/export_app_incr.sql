-- uses: load_records
SELECT kv, partition_id FROM load_records
WHERE day_id = '2024-03-10' AND channel = 'app' AND mode = 'incr'
