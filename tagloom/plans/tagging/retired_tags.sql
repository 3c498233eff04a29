-- uses: profile_entries, private_rules_load, group_dict_load
SELECT rule_id, count(DISTINCT uid) AS users, max(day_id)::DATE AS last_day
FROM profile_entries
WHERE uid <> '' AND rule_id NOT IN (
    SELECT rule_id FROM private_rules_load UNION SELECT group_id FROM group_dict_load
)
GROUP BY rule_id
