-- Distinct viewers and sessions per month of viewing.
SELECT CAST(date_trunc('month', viewing_date) AS DATE) AS month_start, COUNT(DISTINCT user_id) AS unique_viewers,
       COUNT(*) AS sessions
FROM viewing_enriched GROUP BY 1
