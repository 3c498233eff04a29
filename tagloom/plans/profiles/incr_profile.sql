SELECT daily.day_id, split_part(daily.line, chr(1), 1) AS uid, daily.line
FROM daily_profiles AS daily
JOIN whole_profiles AS whole ON split_part(daily.line, chr(1), 1) = split_part(whole.line, chr(1), 1)
WHERE daily.line <> '' AND whole.line <> ''
