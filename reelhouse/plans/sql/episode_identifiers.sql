-- Episode ids and display titles from series name, season and episode.
WITH k AS (
    SELECT regexp_replace(replace(lower(series_name), ' ', '_'), '[,:]', '', 'g') || '_s' || printf('%02d', season_number)
               || 'e' || printf('%02d', episode_number) AS episode_key,
           series_name || ' - S' || printf('%02d', season_number) || 'E' || printf('%02d', episode_number) AS episode_title,
           series_name, season_number, episode_number
    FROM base_contents
    WHERE series_name IS NOT NULL AND season_number IS NOT NULL AND episode_number IS NOT NULL
)
SELECT episode_key, episode_title, series_name, season_number, episode_number FROM (
    SELECT *, row_number() OVER (PARTITION BY episode_key ORDER BY series_name, season_number, episode_number, episode_title) AS rn FROM k
) r WHERE rn = 1
