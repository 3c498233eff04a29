-- uses: profile_entries
WITH seen AS (
    SELECT DISTINCT rule_id, uid, day_id::DATE AS seen_on,
        day_id = min(coalesce(day_id, '')) OVER (PARTITION BY rule_id, uid) AS is_first
    FROM profile_entries WHERE uid <> ''
), days AS (
    SELECT DISTINCT rule_id, seen_on AS day FROM seen
)
SELECT rule_id, day::VARCHAR AS day_id, count(*) FILTER (seen_on = day) AS users,
    count(*) FILTER (seen_on = day AND is_first) AS first_time, count(DISTINCT uid) AS users_7d
FROM days JOIN seen USING (rule_id)
WHERE seen_on BETWEEN day - 6 AND day GROUP BY rule_id, day
