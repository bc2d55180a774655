-- Share of each first-viewing (Monday) week's users active n weeks later.
WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', viewing_date) AS DATE) AS week
    FROM viewing_enriched WHERE viewing_date IS NOT NULL
), cohorts AS (
    SELECT user_id, MIN(week) AS cohort_week FROM weeks GROUP BY user_id
), active AS (
    SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS BIGINT) AS week_offset,
           COUNT(DISTINCT w.user_id) AS active_users
    FROM weeks w JOIN cohorts c ON w.user_id = c.user_id GROUP BY 1, 2
), sizes AS (
    SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_week
)
SELECT a.cohort_week, a.week_offset, s.cohort_size, a.active_users,
       CAST(a.active_users AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN sizes s ON a.cohort_week = s.cohort_week
