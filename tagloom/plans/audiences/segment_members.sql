-- uses: holdings
SELECT segment, uid,
    (sum(weight) FILTER (list_contains(required || alternatives, rule_id)))::BIGINT AS weight
FROM holdings JOIN (VALUES
    ('cross_sell', ['1'], ['2', '3'], ['25']),
    ('core', ['1', '25'], [], []),
    ('prospects', [], ['4', '5', '6'], ['1', '2'])
) AS segments(segment, required, alternatives, excluded)
    ON list_contains(required || alternatives || excluded, rule_id)
GROUP BY segment, uid, required, alternatives, excluded
HAVING list_has_all(list(rule_id), required)
    AND (len(alternatives) = 0 OR list_has_any(list(rule_id), alternatives))
    AND NOT list_has_any(list(rule_id), excluded)
