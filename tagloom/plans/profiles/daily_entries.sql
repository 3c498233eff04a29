-- The entries that each day's log gives each user.
-- uses: tag_actions
SELECT day_id, uid, rule_id, count(*) AS weight, list(DISTINCT sid ORDER BY sid) AS advs
FROM tag_actions GROUP BY day_id, uid, rule_id
