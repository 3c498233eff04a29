-- uses: actions
WITH paced AS (
    SELECT uid, ip, count(*) OVER (
        PARTITION BY uid ORDER BY event_time RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING
    ) AS in_minute
    FROM (SELECT DISTINCT line, uid, ip, event_time FROM actions)
    WHERE uid <> '' AND event_time IS NOT NULL
)
SELECT uid, count(*) AS actions, count(DISTINCT nullif(ip, '')) AS addresses,
    max(in_minute) AS peak_minute
FROM paced GROUP BY uid HAVING peak_minute >= 20 OR addresses > 10
