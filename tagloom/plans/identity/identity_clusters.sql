-- uses: actions
WITH RECURSIVE links AS (
    SELECT * FROM (SELECT DISTINCT uid, ip, bfs FROM actions WHERE uid <> '' AND ip <> '' AND bfs <> '')
    QUALIFY count(*) OVER (PARTITION BY uid) <= 10 AND count(*) OVER (PARTITION BY ip, bfs) <= 10
), edges AS (
    SELECT DISTINCT a.uid AS near, b.uid AS far FROM links AS a JOIN links AS b USING (ip, bfs)
), reachable AS (
    SELECT DISTINCT uid, uid AS reached FROM actions WHERE uid <> ''
    UNION
    SELECT uid, far FROM reachable JOIN edges ON reached = near
)
SELECT uid, min(reached) AS cluster_uid, count(*) AS cluster_size FROM reachable GROUP BY uid
