SELECT DISTINCT replace(fields[1], '+', ' ') AS match_key, unnest(fields[2:]) AS group_id
FROM (
    SELECT string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS fields
    FROM group_dict
)
