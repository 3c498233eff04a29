-- uses: holdings
WITH RECURSIVE everyone AS (
    SELECT count(DISTINCT uid) AS users FROM holdings
), members AS (
    SELECT uid, [rule_id] AS itemset FROM holdings
    UNION ALL
    SELECT uid, list_append(itemset, rule_id)
    FROM members JOIN holdings USING (uid)
    WHERE rule_id > itemset[-1] AND len(itemset) < 4
    QUALIFY count(*) OVER (PARTITION BY itemset, rule_id)
        >= (SELECT greatest(5, users / 200) FROM everyone)
)
SELECT array_to_string(itemset, chr(3)) AS rule_ids, len(itemset)::INTEGER AS set_size,
    count(*) AS users, count(*) / (SELECT users FROM everyone) AS support
FROM members WHERE len(itemset) > 1 GROUP BY itemset
