-- Series linked when at least 25 distinct users watched both; each series takes the smallest
-- name reachable over the links, and the size of that component.
WITH RECURSIVE seen AS (
    SELECT DISTINCT user_id, series_name FROM viewing_enriched WHERE series_name IS NOT NULL
), links AS (
    SELECT a.series_name AS src, b.series_name AS dst
    FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.series_name <> b.series_name
    GROUP BY a.series_name, b.series_name
    HAVING COUNT(*) >= 25
), reach(node, other) AS (
    SELECT DISTINCT series_name, series_name FROM seen
    UNION
    SELECT r.node, l.dst FROM reach r JOIN links l ON l.src = r.other
), labelled AS (
    SELECT node, MIN(other) AS component FROM reach GROUP BY node
)
SELECT node AS series_name, component, COUNT(*) OVER (PARTITION BY component) AS component_size
FROM labelled
