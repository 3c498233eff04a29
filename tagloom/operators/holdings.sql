-- Each real user's ids with their merged weight and advs.
-- uses: profile_entries
SELECT uid, rule_id, sum(weight)::BIGINT AS weight, list_distinct(flatten(list(advs))) AS advs
FROM profile_entries WHERE uid <> '' GROUP BY uid, rule_id
