-- The staged table equals the raw feed as a multiset of rows.
SELECT content_id, title, series_name, season_number, episode_number, genre, target_age_group, production_type, release_date, duration_minutes, production_cost_euros, ingestion_date
FROM contents
