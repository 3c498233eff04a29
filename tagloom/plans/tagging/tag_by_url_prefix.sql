-- uses: actions, private_rules_load
WITH longest AS (
    SELECT page, match_key, rule_id
    FROM (SELECT DISTINCT page FROM actions) JOIN private_rules_load ON starts_with(page, match_key)
    QUALIFY length(match_key) = max(length(match_key)) OVER (PARTITION BY page)
)
SELECT uid, rule_id, count(*) AS weight, count(*) FILTER (page = match_key) AS exact_hits
FROM actions JOIN longest USING (page)
GROUP BY uid, rule_id
