-- uses: site_actions
WITH hosts AS (
    SELECT uid, sid, event_time, [
        translate(regexp_extract(address, '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR address IN [ref, url]] AS host
    FROM site_actions
), touches AS (
    SELECT uid, sid, event_time AS touch_time, host[1] AS ref_host
    FROM hosts WHERE host[1] <> host[2] AND NOT list_contains(host, '')
), placed AS (
    SELECT DISTINCT uid, sid, event_time AS order_time FROM site_actions WHERE action_type = 4
)
SELECT placed.*, ref_host, touch_time
FROM placed LEFT JOIN touches ON placed.uid = touches.uid AND placed.sid = touches.sid
    AND touch_time BETWEEN order_time - 604800 AND order_time
QUALIFY row_number() OVER (
    PARTITION BY placed.uid, placed.sid, order_time ORDER BY touch_time DESC, ref_host) = 1
