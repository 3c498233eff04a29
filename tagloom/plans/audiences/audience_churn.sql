-- uses: pc_tag_ids
WITH members AS (
    SELECT DISTINCT day_id, tag_id, uid FROM pc_tag_ids
    WHERE mode = 'whole' AND updtime > day_id::DATE - 30
)
SELECT tag_id, count(*) FILTER (earlier.uid = later.uid) AS stayed,
    count(*) FILTER (earlier.uid IS NULL) AS joined, count(*) FILTER (later.uid IS NULL) AS departed,
    departed / nullif(departed + stayed, 0) AS churn_rate
FROM (FROM members WHERE day_id = '2024-03-03') AS earlier
FULL JOIN (FROM members WHERE day_id = '2024-03-10') AS later USING (tag_id, uid)
GROUP BY tag_id
