-- uses: whole_profile, profile_lines
SELECT uid, ids, tax, daily_lines
FROM whole_profile
JOIN (SELECT uid, count(day_id) AS daily_lines FROM profile_lines WHERE reason IS NULL GROUP BY uid)
    USING (uid)
