-- Every line of the private rule file that names an id.
SELECT fields[1] AS match_key, fields[2] AS rule_id, line_no
FROM (
    SELECT line_no,
        string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS fields
    FROM private_rules
)
WHERE fields[2] <> ''
