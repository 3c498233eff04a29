-- uses: actions, tag_actions
WITH originals AS (
    SELECT min(line_no) AS line_no, event_day FROM actions WHERE event_day IS NOT NULL
    GROUP BY line, event_day
), entries AS (
    SELECT event_day, uid, rule_id, count(*) AS weight, list(DISTINCT sid ORDER BY sid) AS advs
    FROM tag_actions JOIN originals USING (line_no) GROUP BY event_day, uid, rule_id
)
SELECT event_day, uid, string_agg(rule_id, chr(3) ORDER BY rule_id) AS ids,
    to_json({'tax': list({'w': weight, 'id': rule_id, 'advs': advs} ORDER BY rule_id)})::VARCHAR AS tax
FROM entries GROUP BY event_day, uid
