-- uses: latest_pc_records
SELECT store_key AS uid, updtime, kv, partition_id FROM latest_pc_records WHERE day_id = '2024-03-10'
