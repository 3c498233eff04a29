-- uses: serving_readback
WITH lifetimes AS (
    SELECT tag_id, ttl_seconds // 86400 AS lifetime FROM serving_readback
    QUALIFY ttl_seconds = max(ttl_seconds) OVER (PARTITION BY uid)
)
SELECT tag_id, days_ahead, count(*) FILTER (lifetime = days_ahead) AS expiring,
    count(*) FILTER (lifetime > days_ahead) AS remaining
FROM (SELECT *, unnest(range(1, 31))::INTEGER AS days_ahead FROM lifetimes)
GROUP BY tag_id, days_ahead
