-- uses: actions, private_rules_load, group_dict_load
SELECT actions.line_no, 'private' AS origin, rule_id, day_id, uid, sid
FROM actions JOIN private_rules_load ON page = match_key
UNION ALL
SELECT line_no, 'public', group_id, day_id, uid, sid
FROM actions JOIN group_dict_load ON title = match_key
