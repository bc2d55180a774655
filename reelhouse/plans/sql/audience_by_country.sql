-- Audience figures per viewer country.
SELECT user_country, COUNT(*) AS views, COUNT(DISTINCT user_id) AS active_users,
       coalesce(SUM(view_duration_minutes), 0) / 60.0 AS total_hours,
       count_if(is_completed_view) AS completed_views, AVG(completion_rate) AS avg_completion_rate
FROM viewing_enriched GROUP BY user_country
