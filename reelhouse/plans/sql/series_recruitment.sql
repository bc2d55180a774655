-- Viewers of each series and production type, and what those did whose very first session it was.
WITH dated AS (
    FROM viewing_enriched WHERE start_timestamp IS NOT NULL
), recruit AS (
    SELECT DISTINCT ON (user_id) user_id, series_name, production_type, start_timestamp, viewing_date
    FROM dated ORDER BY user_id, start_timestamp, session_id
), fate AS (
    SELECT r.series_name, r.production_type, bool_or(s.viewing_date > r.viewing_date) AS returned,
           bool_or(s.start_timestamp > r.start_timestamp AND s.series_name IS DISTINCT FROM r.series_name) AS explored
    FROM recruit r JOIN dated s USING (user_id) GROUP BY r.user_id, r.series_name, r.production_type
), won AS (
    SELECT series_name, production_type, COUNT(*) AS recruited, count_if(returned) AS back, count_if(explored) AS further
    FROM fate GROUP BY ALL
), seen AS (
    SELECT series_name, production_type, COUNT(DISTINCT user_id) AS viewers FROM dated GROUP BY ALL
)
SELECT s.*, ifnull(recruited, 0) AS recruited_viewers, ifnull(back, 0) AS returned_viewers, ifnull(further, 0) AS exploring_viewers
FROM seen s LEFT JOIN won w ON s.series_name IS NOT DISTINCT FROM w.series_name AND s.production_type IS NOT DISTINCT FROM w.production_type
