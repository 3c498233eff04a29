-- uses: profile_entries
SELECT uid, rule_id, sum(weight)::BIGINT AS weight,
    list_sort(list_distinct(flatten(list(advs)))) AS advs, max(day_id) AS last_day
FROM profile_entries GROUP BY uid, rule_id
