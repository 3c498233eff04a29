-- uses: holdings
WITH held AS (
    SELECT uid, rule_id, count(*) OVER (PARTITION BY rule_id) AS users FROM holdings
)
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS shared_users,
    a.users AS users_a, b.users AS users_b,
    count(*) / (a.users + b.users - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT uid) FROM holdings) / (a.users * b.users) AS lift
FROM held AS a JOIN held AS b ON a.uid = b.uid AND a.rule_id < b.rule_id
GROUP BY a.rule_id, b.rule_id, a.users, b.users HAVING count(*) >= 3
