-- Mean completion, completed share and sessions per series.
SELECT series_name, AVG(completion_rate) AS avg_completion_rate,
       CAST(count_if(is_completed_view) AS DOUBLE) / COUNT(*) AS completed_share, COUNT(*) AS sessions
FROM viewing_enriched GROUP BY series_name
