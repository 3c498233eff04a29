-- uses: daily_entries
SELECT day_id, uid, string_agg(rule_id, chr(3) ORDER BY rule_id) AS ids,
    to_json({'tax': list({'w': weight, 'id': rule_id, 'advs': advs} ORDER BY rule_id)})::VARCHAR AS tax
FROM daily_entries GROUP BY day_id, uid
