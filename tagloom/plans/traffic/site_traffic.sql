-- uses: actions
SELECT day_id, sid, count(*) AS actions, count(*) FILTER (action_type = 4) AS orders,
    count(DISTINCT nullif(uid, '')) AS users,
    count(DISTINCT nullif(uid, '')) FILTER (is_new = 1) AS new_users,
    count(DISTINCT nullif(ip, '')) AS addresses
FROM actions GROUP BY CUBE (day_id, sid)
