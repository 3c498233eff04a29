-- uses: profile_lines
SELECT origin, line_no, entry_no::INTEGER AS entry_no, day_id, uid,
    entry.rule_id AS rule_id, entry.weight AS weight, entry.advs AS advs
FROM (
    SELECT origin, line_no, day_id, uid, unnest(entries) AS entry,
        generate_subscripts(entries, 1) AS entry_no
    FROM profile_lines WHERE reason IS NULL
)
