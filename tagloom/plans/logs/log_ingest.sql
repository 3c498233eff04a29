-- uses: actions
SELECT line_no, day_id, version, action_type, uid, is_new, sid, session_id, server_time, event_day,
    url, user_agent, ip, tid, ms, ref, title, bfs
FROM actions
