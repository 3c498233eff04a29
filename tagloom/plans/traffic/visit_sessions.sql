-- uses: site_actions
WITH paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY uid, sid ORDER BY event_time) AS pause
    FROM (SELECT DISTINCT line, uid, sid, event_time, action_type, page FROM site_actions)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY uid, sid ORDER BY event_time) AS visit
    FROM paused
)
SELECT uid, sid, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS actions,
    count(*) FILTER (action_type = 4) AS orders, count(DISTINCT nullif(page, '')) AS pages,
    first(page ORDER BY event_time, page) AS landing_page
FROM numbered GROUP BY uid, sid, visit
