-- uses: actions
SELECT day_id, sid, count(*) AS actions, count(*) FILTER (action_type = 4) AS orders,
    count(*) FILTER (uid = '') AS anonymous, max(event_time) AS last_time
FROM actions GROUP BY day_id, sid
