-- Share of viewers with two or more active days; pooled mean gap between active days.
WITH days AS (
    SELECT DISTINCT user_id, viewing_date FROM viewing_enriched WHERE viewing_date IS NOT NULL
), gaps AS (
    SELECT user_id, date_diff('day', lag(viewing_date) OVER (PARTITION BY user_id ORDER BY viewing_date), viewing_date) AS gap
    FROM days
), per_user AS (
    SELECT v.user_id, (SELECT COUNT(*) FROM days d WHERE d.user_id = v.user_id) AS n
    FROM (SELECT DISTINCT user_id FROM viewing_enriched) v
)
SELECT COUNT(*) AS viewers, count_if(n >= 2) AS returning_viewers,
       CASE WHEN COUNT(*) > 0 THEN CAST(count_if(n >= 2) AS DOUBLE) / COUNT(*) END AS return_rate,
       (SELECT AVG(gap) FROM gaps WHERE gap IS NOT NULL) AS avg_days_between_visits
FROM per_user
