-- uses: holdings
SELECT rule_id, uid, row_number() OVER (PARTITION BY rule_id ORDER BY weight DESC, uid) AS place,
    weight, count(*) OVER (PARTITION BY rule_id) AS audience_size
FROM holdings WHERE weight > 0 QUALIFY place <= ceil(audience_size / 10)
