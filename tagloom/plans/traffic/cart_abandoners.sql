-- uses: site_actions
WITH products AS (
    SELECT sid, uid, page, max(event_time) FILTER (action_type = 3) AS last_added,
        count(DISTINCT event_time) FILTER (action_type = 2) AS views
    FROM site_actions WHERE page <> '' GROUP BY sid, uid, page
)
SELECT * FROM products
WHERE last_added IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM site_actions AS later
    WHERE later.uid = products.uid AND later.sid = products.sid
        AND later.action_type = 4 AND later.event_time >= products.last_added
)
