-- Views and likes per episode min-max scaled, and their mean.
WITH b AS (SELECT MIN(views) AS vmin, MAX(views) AS vmax, MIN(likes) AS lmin, MAX(likes) AS lmax FROM episode_buzz),
s AS (
    SELECT e.content_id, e.views, e.likes,
           CASE WHEN b.vmax > b.vmin THEN CAST(e.views - b.vmin AS DOUBLE) / (b.vmax - b.vmin) END AS views_scaled,
           CASE WHEN b.lmax > b.lmin THEN CAST(e.likes - b.lmin AS DOUBLE) / (b.lmax - b.lmin) END AS likes_scaled
    FROM episode_buzz e, b
)
SELECT content_id, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes, views_scaled, likes_scaled,
       (views_scaled + likes_scaled) / 2 AS popularity
FROM s
