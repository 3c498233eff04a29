-- uses: actions
WITH opted_out AS (
    SELECT DISTINCT uid,
        unnest(['whole_profiles', 'daily_profiles', 'pc_tags_incr', 'pc_tags_whole']) AS table_name
    FROM actions WHERE action_type = 9 AND uid <> ''
), stored AS (
    SELECT split_part(line, chr(1), 1) AS uid, 'whole_profiles' AS table_name FROM whole_profiles
    UNION ALL SELECT split_part(line, chr(1), 1), 'daily_profiles' FROM daily_profiles
    UNION ALL SELECT uid, 'pc_tags_incr' FROM pc_tags_incr
    UNION ALL SELECT uid, 'pc_tags_whole' FROM pc_tags_whole
)
SELECT uid, table_name, count(stored.uid) AS removed
FROM opted_out LEFT JOIN stored USING (uid, table_name) GROUP BY uid, table_name
