-- uses: actions, load_records, latest_pc_records
WITH loads AS (
    SELECT store_key AS uid, day_id::DATE AS loaded_on,
        day_id::DATE + (ttl_seconds // 86400)::INTEGER AS expires_on
    FROM (FROM latest_pc_records UNION ALL FROM load_records WHERE channel = 'pc' AND mode = 'incr')
    QUALIFY mode = min(mode) OVER (PARTITION BY store_key, day_id)
)
SELECT event_day, sid, CASE WHEN loaded_on IS NULL THEN 'unknown'
        WHEN expires_on > event_day THEN 'hit' ELSE 'expired' END AS outcome,
    count(*) AS actions, count(DISTINCT visits.uid) AS users, avg(event_day - loaded_on) AS mean_age
FROM (FROM actions WHERE uid <> '' AND event_day IS NOT NULL) AS visits
ASOF LEFT JOIN loads ON visits.uid = loads.uid AND event_day > loaded_on
GROUP BY event_day, sid, outcome
