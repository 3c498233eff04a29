-- uses: actions
SELECT sid, split_part(piece, '=', 1) AS feature,
    substr(piece, instr(piece, '=') + 1) AS feature_value,
    count(DISTINCT line_no) AS actions, count(DISTINCT nullif(uid, '')) AS users
FROM (SELECT line_no, sid, uid, unnest(string_split(bfs, chr(0))) AS piece FROM actions)
WHERE instr(piece, '=') > 1 GROUP BY ALL
