-- uses: pc_tag_ids
SELECT uid, array_to_string(list_sort(list(DISTINCT tag_id)), ',') AS tags,
    max(CASE mode WHEN 'whole' THEN updtime ELSE day_id::DATE END) AS updtime,
    CASE WHEN bool_and(mode = 'whole') THEN 'kept' WHEN bool_and(mode = 'incr') THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM pc_tag_ids
WHERE (mode = 'whole' AND day_id = '2024-03-10') OR (mode = 'incr' AND day_id > '2024-03-10')
GROUP BY uid
