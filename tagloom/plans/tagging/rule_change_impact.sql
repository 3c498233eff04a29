-- uses: actions, rule_versions
WITH edits AS (
    SELECT match_key AS page, arg_min(rule_id, line_no) AS first_id, arg_max(rule_id, line_no) AS last_id
    FROM rule_versions GROUP BY match_key
), earlier AS (
    SELECT DISTINCT first_id AS rule_id, uid FROM actions JOIN edits USING (page) WHERE uid <> ''
), later AS (
    SELECT DISTINCT last_id AS rule_id, uid FROM actions JOIN edits USING (page) WHERE uid <> ''
)
SELECT rule_id, count(earlier.uid) AS users_before, count(later.uid) AS users_after,
    count(*) FILTER (earlier.uid IS NULL) AS gained, count(*) FILTER (later.uid IS NULL) AS lost
FROM earlier FULL JOIN later USING (rule_id, uid)
GROUP BY rule_id
