-- uses: holdings, actions
WITH RECURSIVE scores AS (
    SELECT 0 AS step, uid, is_seed, is_seed::DOUBLE AS score
    FROM (
        SELECT DISTINCT uid, uid IN (SELECT uid FROM actions WHERE action_type = 4) AS is_seed
        FROM holdings
    )
    UNION ALL
    SELECT step + 1, uid, is_seed, 0.15 * is_seed::DOUBLE + 0.85 * avg(id_score)
    FROM (
        SELECT step, uid, is_seed, avg(score) OVER (PARTITION BY rule_id) AS id_score
        FROM scores JOIN holdings USING (uid) WHERE step < 10
    )
    GROUP BY step, uid, is_seed
)
SELECT uid, is_seed, score FROM scores WHERE step = 10
