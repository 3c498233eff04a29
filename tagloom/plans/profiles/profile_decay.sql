-- uses: profile_entries
SELECT uid, rule_id, sum(weight)::BIGINT AS weight, sum(weight * pow(0.5, age / 7)) AS score
FROM (SELECT *, DATE '2024-02-29' - coalesce(day_id, '2024-02-15')::DATE AS age FROM profile_entries)
WHERE weight > 0 AND age >= 0 GROUP BY uid, rule_id
