-- uses: actions, tag_actions
SELECT event_time // 3600 * 3600 AS hour_start, rule_id, count(*) AS items,
    count(DISTINCT nullif(actions.uid, '')) AS users
FROM tag_actions JOIN actions USING (line_no)
WHERE event_time IS NOT NULL GROUP BY ALL
