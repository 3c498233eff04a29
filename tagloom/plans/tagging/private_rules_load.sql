-- uses: rule_versions
SELECT match_key, rule_id, line_no, count(*) OVER (PARTITION BY match_key) - 1 AS overridden
FROM rule_versions
QUALIFY line_no = max(line_no) OVER (PARTITION BY match_key)
