-- Headline figures for November 2026, smartphones and tablets, in-house productions.
SELECT COUNT(*) AS views, COUNT(DISTINCT user_id) AS active_users,
       coalesce(SUM(view_duration_minutes), 0) / 60.0 AS total_hours,
       count_if(is_completed_view) AS completed_views, AVG(completion_rate) AS avg_completion_rate
FROM viewing_enriched
WHERE viewing_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
  AND device_type IN ('smartphone', 'tablette') AND production_type = 'Original Studio'
