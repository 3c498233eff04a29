-- uses: actions, holdings
WITH RECURSIVE visitors AS MATERIALIZED (
    SELECT sid, ids, count(*) OVER (PARTITION BY sid) AS total
    FROM (SELECT DISTINCT sid, uid FROM actions WHERE uid <> '' AND sid <> '')
    LEFT JOIN (SELECT uid, list(rule_id) AS ids FROM holdings GROUP BY uid) USING (uid)
), plans(sid, total, picked, added, reached) AS (
    SELECT DISTINCT sid, total, []::VARCHAR[], 0::BIGINT, 0::BIGINT FROM visitors
    UNION ALL
    SELECT sid, total, list_append(picked, rule_id), count(*), reached + count(*)
    FROM (
        SELECT sid, total, picked, reached, unnest(ids) AS rule_id
        FROM plans JOIN visitors USING (sid, total)
        WHERE len(picked) < 10 AND NOT list_has_any(ids, picked)
    )
    GROUP BY sid, total, picked, reached, rule_id
    QUALIFY row_number() OVER (PARTITION BY sid ORDER BY count(*) DESC, rule_id) = 1
)
SELECT sid, len(picked)::INTEGER AS place, picked[-1] AS rule_id, added, reached,
    reached / total AS share
FROM plans WHERE added > 0
