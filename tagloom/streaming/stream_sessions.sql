-- uses: site_actions
WITH paused AS (
    SELECT uid, sid, event_time,
        event_time - lag(event_time) OVER (PARTITION BY uid, sid ORDER BY event_time) AS pause
    FROM site_actions
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY uid, sid ORDER BY event_time) AS visit
    FROM paused
)
SELECT uid, sid, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS actions
FROM numbered GROUP BY uid, sid, visit
