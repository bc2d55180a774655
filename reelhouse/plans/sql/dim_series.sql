-- Series dimension. A viewer's best day is the most different episodes of a series seen in a day;
-- viewers whose best day has three or more are binge watchers.
WITH best_day AS (
    SELECT series_name, user_id, MAX(seen) AS episodes
    FROM (SELECT DISTINCT series_name, user_id, viewing_date,
                 COUNT(DISTINCT content_id) OVER (PARTITION BY series_name, user_id, viewing_date) AS seen
          FROM viewing_enriched)
    GROUP BY ALL
)
SELECT md5(coalesce(c.series_name, '_dbt_utils_surrogate_key_null_')) AS series_sk,
       c.series_name, c.genre, c.target_age_group,
       year(MIN(c.release_date)) AS first_release_year,
       COUNT(DISTINCT c.season_number) AS total_seasons,
       COUNT(DISTINCT c.episode_number) AS total_episodes,
       (SELECT COUNT(*) FROM best_day b WHERE b.series_name = c.series_name AND b.episodes >= 3) AS binge_watchers_count,
       (SELECT COUNT(*) FROM best_day b WHERE b.series_name = c.series_name) AS total_viewers
FROM base_contents c
GROUP BY c.series_name, c.genre, c.target_age_group
