-- uses: actions
WITH cohorts AS (
    SELECT uid, min(event_day) AS cohort_day, count(*) OVER (PARTITION BY min(event_day)) AS cohort_size
    FROM actions WHERE uid <> '' AND is_new = 1 GROUP BY uid
)
SELECT cohort_day, (event_day - cohort_day)::INTEGER AS days_later, count(DISTINCT uid) AS users,
    cohort_size, count(DISTINCT uid) / cohort_size AS retention
FROM actions JOIN cohorts USING (uid)
WHERE event_day >= cohort_day GROUP BY cohort_day, event_day, cohort_size
