-- uses: actions, tag_actions
WITH untagged AS (
    SELECT sid, page, count(DISTINCT nullif(uid, '')) AS users, count(*) AS actions
    FROM actions ANTI JOIN tag_actions USING (line_no)
    WHERE sid <> '' AND page <> '' GROUP BY sid, page
)
SELECT sid,
    row_number() OVER (PARTITION BY sid ORDER BY users DESC, actions DESC, page)::INTEGER AS place,
    page, users, actions
FROM untagged QUALIFY place <= 20
