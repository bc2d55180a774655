-- Audience figures per viewer age band.
SELECT CASE WHEN user_age BETWEEN 3 AND 5 THEN '3-5' WHEN user_age BETWEEN 6 AND 8 THEN '6-8'
            WHEN user_age BETWEEN 9 AND 12 THEN '9-12' WHEN user_age BETWEEN 13 AND 17 THEN '13-17'
            WHEN user_age BETWEEN 18 AND 25 THEN '18-25' WHEN user_age BETWEEN 26 AND 35 THEN '26-35'
            WHEN user_age BETWEEN 36 AND 50 THEN '36-50' WHEN user_age BETWEEN 51 AND 70 THEN '51-70'
            ELSE 'other' END AS age_band, COUNT(*) AS views, COUNT(DISTINCT user_id) AS active_users,
       coalesce(SUM(view_duration_minutes), 0) / 60.0 AS total_hours,
       count_if(is_completed_view) AS completed_views, AVG(completion_rate) AS avg_completion_rate
FROM viewing_enriched GROUP BY 1
