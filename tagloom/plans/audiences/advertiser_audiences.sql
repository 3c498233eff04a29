-- uses: holdings, audience_sizes
WITH visits AS (
    SELECT uid, sid, count(*) OVER (PARTITION BY sid) AS visitors
    FROM (SELECT DISTINCT uid, unnest(advs) AS sid FROM holdings)
), interests AS (
    SELECT sid, rule_id, count(*) AS users, visitors
    FROM visits JOIN holdings USING (uid) GROUP BY sid, rule_id, visitors HAVING count(*) >= 3
)
SELECT interests.*, interests.users / visitors / share AS affinity
FROM interests JOIN audience_sizes USING (rule_id)
