-- Distinct viewers and sessions per viewing day.
SELECT viewing_date, COUNT(DISTINCT user_id) AS active_users, COUNT(*) AS sessions
FROM viewing_enriched GROUP BY viewing_date
