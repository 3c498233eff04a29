-- uses: daily_entries
SELECT day_id, uid, rule_id, weight, advs FROM daily_entries
