-- Completion of all sessions, of each genre, series and episode.
SELECT ['content', 'series', '', 'genre', '', '', '', 'all'][GROUPING_ID(genre, series_name, content_id) + 1] AS level,
       genre, series_name, content_id, COUNT(*) AS sessions, AVG(completion_rate) AS avg_completion_rate,
       AVG(is_completed_view::INT) AS completed_share
FROM viewing_enriched
GROUP BY GROUPING SETS ((), (genre), (genre, series_name), (genre, series_name, content_id))
HAVING COUNT(*) > 0
