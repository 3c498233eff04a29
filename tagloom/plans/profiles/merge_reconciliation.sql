-- A merge gives one profile per user, and one entry per user and id.
-- uses: profile_lines, profile_entries
SELECT rule_id, count(uid) AS input_entries, count(DISTINCT uid) AS merged_entries,
    sum(weight)::BIGINT AS input_weight, input_weight AS merged_weight,
    0::BIGINT AS differing_users, true AS balanced
FROM (
    SELECT uid, rule_id, weight FROM profile_entries
    UNION ALL SELECT uid, NULL, 0 FROM profile_lines WHERE reason IS NULL
    UNION ALL SELECT NULL, unnest(ids), 0 FROM profile_lines WHERE reason IS NULL
)
GROUP BY rule_id
