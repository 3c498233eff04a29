-- uses: actions, private_rules_load, group_dict_load
WITH matches AS (
    SELECT 'private' AS origin, rule_id, match_key, uid
    FROM private_rules_load LEFT JOIN actions ON page = match_key
    UNION ALL
    SELECT 'public', group_id, match_key, uid
    FROM group_dict_load LEFT JOIN actions ON title = match_key
)
SELECT origin, rule_id,
    count(DISTINCT match_key) AS match_keys,
    count(DISTINCT match_key) FILTER (uid IS NOT NULL) AS matched_keys,
    count(uid) AS items,
    count(DISTINCT nullif(uid, '')) AS users
FROM matches GROUP BY origin, rule_id
