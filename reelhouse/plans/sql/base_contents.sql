-- Cleaned catalogue: latest snapshot, id required, strings trimmed, latest release per id.
SELECT content_id, title, series_name, season_number, episode_number, genre, target_age_group,
       production_type, release_date, duration_minutes, production_cost_euros, ingestion_date, _loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY content_id
        ORDER BY release_date DESC NULLS LAST, title ASC NULLS FIRST, series_name ASC NULLS FIRST,
                 season_number ASC NULLS FIRST, episode_number ASC NULLS FIRST, genre ASC NULLS FIRST,
                 target_age_group ASC NULLS FIRST, production_type ASC NULLS FIRST,
                 duration_minutes ASC NULLS FIRST, production_cost_euros ASC NULLS FIRST,
                 ingestion_date ASC NULLS FIRST) AS rn
    FROM (
        SELECT trim(content_id, {ws}) AS content_id, trim(title, {ws}) AS title, trim(series_name, {ws}) AS series_name,
               season_number, episode_number, trim(genre, {ws}) AS genre, trim(target_age_group, {ws}) AS target_age_group,
               trim(production_type, {ws}) AS production_type, release_date, duration_minutes, production_cost_euros,
               ingestion_date, localtimestamp AS _loaded_at
        FROM contents
        WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents) AND content_id IS NOT NULL
    ) t
) r
WHERE rn = 1
