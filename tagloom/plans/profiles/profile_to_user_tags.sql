-- uses: profile_lines
SELECT uid, array_to_string(list_sort(list_distinct(flatten(list(ids)))), ',') AS tags,
    max(coalesce(day_id, '2024-02-15'))::DATE AS updtime, '2024-02-29' AS day_id
FROM profile_lines WHERE reason IS NULL AND len(ids) > 0 GROUP BY uid
