SELECT line_no, day_id, split_part(line, chr(1), 1) AS uid, line
FROM daily_profiles
WHERE line <> '' AND uid IN (SELECT split_part(line, chr(1), 1) FROM whole_profiles WHERE line <> '')
