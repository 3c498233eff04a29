-- uses: profile_entries
SELECT uid, rule_id, sum(weight)::BIGINT AS weight, count(DISTINCT day_id)::INTEGER AS active_days,
    list_sort(list_distinct(flatten(list(advs)))) AS advs
FROM profile_entries WHERE day_id BETWEEN '2024-02-23' AND '2024-02-29' GROUP BY uid, rule_id
