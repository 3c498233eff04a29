-- uses: site_actions
SELECT cart.uid, cart.sid, cart.event_time AS cart_time, min(later.event_time) AS order_time
FROM (FROM site_actions WHERE action_type = 3) AS cart
LEFT JOIN (FROM site_actions WHERE action_type = 4) AS later
    ON later.uid = cart.uid AND later.sid = cart.sid
    AND later.event_time BETWEEN cart.event_time AND cart.event_time + 3600
GROUP BY cart.uid, cart.sid, cart.event_time
