SELECT line_no, day_id, uid,
    CASE
        WHEN uid IN (SELECT split_part(line, chr(1), 1) FROM whole_profiles WHERE line <> '')
            THEN 'known'
        WHEN day_id > min(day_id) OVER (PARTITION BY uid) THEN 'returning'
        ELSE 'new'
    END AS status
FROM (SELECT line_no, day_id, split_part(line, chr(1), 1) AS uid FROM daily_profiles WHERE line <> '')
