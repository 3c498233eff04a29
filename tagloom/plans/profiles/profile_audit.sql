-- uses: profile_lines
WITH sound AS (
    SELECT *, [entry.rule_id FOR entry IN entries] AS entry_ids,
        count(*) OVER (PARTITION BY origin, day_id, uid) AS user_lines
    FROM profile_lines WHERE reason IS NULL
)
SELECT origin, line_no, reason AS finding FROM profile_lines WHERE reason IS NOT NULL
UNION ALL
SELECT origin, line_no, 'no_entries' FROM sound WHERE len(entries) = 0
UNION ALL
SELECT origin, line_no, 'ids_differ' FROM sound
WHERE list_sort(list_distinct(ids)) <> list_sort(list_distinct(entry_ids))
UNION ALL
SELECT origin, line_no, 'id_twice' FROM sound WHERE list_unique(entry_ids) < len(entries)
UNION ALL
SELECT origin, line_no, 'adv_twice' FROM sound
WHERE len([1 FOR entry IN entries IF list_unique(entry.advs) < len(entry.advs)]) > 0
UNION ALL
SELECT origin, line_no, 'uid_twice' FROM sound WHERE user_lines > 1
