-- uses: holdings
SELECT rule_id, count(*) AS users, sum(weight)::BIGINT AS weight,
    len(list_distinct(flatten(list(advs)))) AS advertisers,
    count(*) / (SELECT count(DISTINCT uid) FROM holdings) AS share
FROM holdings GROUP BY rule_id
