-- Audience figures per tenure band at 2026-12-01.
SELECT CASE WHEN t < 0 THEN 'future' WHEN t >= 730 THEN '730+' WHEN t >= 365 THEN '365-729'
            WHEN t >= 90 THEN '90-364' WHEN t >= 30 THEN '30-89' ELSE '0-29' END AS tenure_band,
       COUNT(*) AS views, COUNT(DISTINCT user_id) AS active_users,
       coalesce(SUM(view_duration_minutes), 0) / 60.0 AS total_hours,
       count_if(is_completed_view) AS completed_views, AVG(completion_rate) AS avg_completion_rate
FROM (SELECT *, date_diff('day', registration_date, DATE '2026-12-01') AS t FROM viewing_enriched) e
GROUP BY 1
