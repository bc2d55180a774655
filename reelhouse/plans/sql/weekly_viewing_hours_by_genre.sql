-- Hours and sessions per year, Sunday-based week and genre.
SELECT CAST(year(viewing_date) AS BIGINT) AS year, CAST(strftime(viewing_date, '%U') AS BIGINT) AS week_number, genre,
       coalesce(SUM(view_duration_minutes), 0) / 60.0 AS total_hours, COUNT(*) AS sessions
FROM viewing_enriched GROUP BY 1, 2, 3
