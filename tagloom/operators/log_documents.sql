-- The log lines that are one JSON object.
SELECT * FROM (
    SELECT line_no, day_id, line, CASE WHEN json_valid(line) THEN line::JSON END AS document
    FROM action_log
)
WHERE json_type(document) = 'OBJECT'
