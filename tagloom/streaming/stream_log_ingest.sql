-- uses: actions
SELECT DISTINCT sha256(line) AS line_hash, uid, sid, url, action_type, server_time, event_day
FROM actions
