-- uses: profile_lines, profile_entries
WITH users AS (
    SELECT uid, array_to_string(list_sort(list_distinct(flatten(list(ids)))), chr(3)) AS ids
    FROM profile_lines WHERE reason IS NULL GROUP BY uid
), summed AS (
    SELECT uid, rule_id, sum(weight)::BIGINT AS weight,
        list_sort(list_distinct(flatten(list(advs)))) AS advs
    FROM profile_entries GROUP BY uid, rule_id
), listed AS (
    SELECT uid, list({'w': weight, 'id': rule_id, 'advs': advs} ORDER BY rule_id) AS entries
    FROM summed GROUP BY uid
)
SELECT uid, coalesce(ids, '') AS ids, to_json({'tax': coalesce(entries, [])})::VARCHAR AS tax
FROM users LEFT JOIN listed USING (uid)
