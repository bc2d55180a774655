-- Pearson correlation across episodes of mentions and likes with views.
SELECT COUNT(*) AS episodes,
       CASE WHEN stddev_samp(mentions) * stddev_samp(views) > 0
            THEN covar_samp(mentions, views) / (stddev_samp(mentions) * stddev_samp(views)) END AS corr_mentions_views,
       CASE WHEN stddev_samp(likes) * stddev_samp(views) > 0
            THEN covar_samp(likes, views) / (stddev_samp(likes) * stddev_samp(views)) END AS corr_likes_views
FROM episode_buzz
