-- Viewers of each episode, and those with a later session of the episode after it.
WITH episode AS (
    SELECT content_id, series_name, season_number, episode_number,
           LEAD(content_id) OVER (PARTITION BY series_name ORDER BY season_number, episode_number, content_id) AS next_content_id
    FROM base_contents
    WHERE series_name IS NOT NULL AND season_number IS NOT NULL AND episode_number IS NOT NULL
), viewer AS (
    SELECT content_id, user_id, MIN(start_timestamp) AS first
    FROM viewing_enriched WHERE start_timestamp IS NOT NULL GROUP BY ALL
), went_on AS (
    SELECT DISTINCT content_id, user_id, TRUE AS later
    FROM viewer v JOIN episode e USING (content_id)
    WHERE EXISTS (FROM viewing_enriched n WHERE n.user_id = v.user_id AND n.content_id = e.next_content_id AND n.start_timestamp > v.first)
)
SELECT content_id, series_name, season_number, episode_number, next_content_id, COUNT(user_id) AS viewers,
       CASE WHEN next_content_id IS NOT NULL THEN COUNT(later) END AS continued_viewers,
       COUNT(later) / nullif(CASE WHEN next_content_id IS NOT NULL THEN COUNT(user_id) END, 0) AS continuation_rate
FROM episode LEFT JOIN viewer USING (content_id) LEFT JOIN went_on USING (content_id, user_id)
GROUP BY content_id, series_name, season_number, episode_number, next_content_id
