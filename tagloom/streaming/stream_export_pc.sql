-- uses: load_records
SELECT store_key AS uid, day_id, kv, partition_id
FROM load_records WHERE channel = 'pc' AND mode = 'incr'
QUALIFY day_id = max(day_id) OVER (PARTITION BY store_key)
