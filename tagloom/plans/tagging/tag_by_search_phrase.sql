-- uses: actions, group_dict_load
WITH searches AS (
    SELECT uid, [piece[3:]
        FOR piece IN string_split(regexp_extract(split_part(ref, '#', 1), '(?s)\?(.*)', 1), '&')
        IF starts_with(piece, 'q=')][1] AS escaped
    FROM actions
), decoded AS (
    SELECT uid, TRY(url_decode(replace(escaped, '+', ' '))) AS match_key
    FROM searches WHERE NOT contains(regexp_replace(escaped, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
)
SELECT uid, group_id, count(*) AS weight, count(DISTINCT match_key) AS phrases
FROM decoded JOIN group_dict_load USING (match_key)
GROUP BY uid, group_id
