-- uses: actions
WITH copies AS (
    SELECT line_no, uid, event_day, row_number() OVER (PARTITION BY line ORDER BY day_id) AS copy_no
    FROM actions
)
SELECT day_id,
    count(*) AS lines,
    count(*) FILTER (line = '') AS empty_lines,
    count(copy_no) AS actions,
    count(*) FILTER (line <> '' AND copy_no IS NULL) AS malformed,
    count(*) FILTER (uid = '') AS blank_uid,
    count(copy_no) FILTER (event_day IS NULL) AS untimed,
    count(*) FILTER (event_day < day_id::DATE) AS late,
    count(*) FILTER (copy_no > 1) AS redelivered
FROM action_log LEFT JOIN copies USING (line_no)
GROUP BY day_id
