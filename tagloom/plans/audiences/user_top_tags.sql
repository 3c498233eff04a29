-- uses: holdings
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY weight DESC, rule_id)::INTEGER AS place,
    rule_id, weight, weight / sum(weight) OVER (PARTITION BY uid) AS share
FROM holdings WHERE weight > 0 QUALIFY place <= 5
