-- Each browser's newest record in each snapshot.
-- uses: load_records
SELECT * FROM load_records WHERE channel = 'pc' AND mode = 'whole'
QUALIFY updtime = max(updtime) OVER (PARTITION BY day_id, store_key)
