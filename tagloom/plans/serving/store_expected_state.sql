-- uses: load_records, latest_pc_records
WITH loads AS (
    FROM latest_pc_records WHERE day_id = '2024-03-10'
    UNION ALL
    FROM load_records
    WHERE channel = 'pc' AND mode = 'incr' AND day_id BETWEEN '2024-03-11' AND '2024-03-14'
)
SELECT store_key AS uid, store_value, day_id::DATE AS loaded_on,
    day_id::DATE + (ttl_seconds // 86400)::INTEGER AS expires_on, partition_id
FROM loads
QUALIFY day_id = max(day_id) OVER (PARTITION BY store_key) AND expires_on > DATE '2024-03-15'
