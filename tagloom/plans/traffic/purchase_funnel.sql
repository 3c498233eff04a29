-- uses: site_actions
WITH viewed AS (
    SELECT uid, sid, event_time, action_type,
        min(event_time) FILTER (action_type = 2) OVER (PARTITION BY uid, sid) AS first_view
    FROM site_actions
), carted AS (
    SELECT *, min(event_time) FILTER (action_type = 3 AND event_time >= first_view)
        OVER (PARTITION BY uid, sid) AS first_cart
    FROM viewed
)
SELECT sid, count(DISTINCT uid) AS visitors,
    count(DISTINCT uid) FILTER (first_view IS NOT NULL) AS viewers,
    count(DISTINCT uid) FILTER (first_cart IS NOT NULL) AS carters,
    count(DISTINCT uid) FILTER (action_type = 4 AND event_time >= first_cart) AS buyers
FROM carted GROUP BY sid
