-- Sessions and distinct viewers per weekday name and start hour.
SELECT strftime(start_timestamp, '%A') AS day_of_week, CAST(hour(start_timestamp) AS BIGINT) AS start_hour,
       COUNT(*) AS sessions, COUNT(DISTINCT user_id) AS viewers
FROM viewing_enriched GROUP BY 1, 2
