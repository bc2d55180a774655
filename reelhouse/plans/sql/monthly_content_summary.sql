-- Per episode and month: audience figures.
SELECT content_id, CAST(date_trunc('month', viewing_date) AS DATE) AS month_start, COUNT(*) AS views, COUNT(DISTINCT user_id) AS active_users,
       coalesce(SUM(view_duration_minutes), 0) / 60.0 AS total_hours,
       count_if(is_completed_view) AS completed_views, AVG(completion_rate) AS avg_completion_rate
FROM viewing_enriched GROUP BY 1, 2
