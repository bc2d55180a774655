-- Values outside the declared lists in the cleaned tables.
SELECT 'base_contents' AS model, 'genre' AS column_name, genre AS value, COUNT(*) AS occurrences FROM base_contents
WHERE genre IS NOT NULL AND genre NOT IN ('Action', 'Aventure', 'Comédie', 'Éducatif', 'Science-Fiction', 'Fantaisie', 'Documentaire') GROUP BY genre
UNION ALL
SELECT 'base_contents' AS model, 'target_age_group' AS column_name, target_age_group AS value, COUNT(*) AS occurrences FROM base_contents
WHERE target_age_group IS NOT NULL AND target_age_group NOT IN ('3-5 ans', '6-8 ans', '9-12 ans', '13-17 ans', '18-24 ans', '25-34 ans', '35-44 ans', '45-54 ans') GROUP BY target_age_group
UNION ALL
SELECT 'base_contents' AS model, 'production_type' AS column_name, production_type AS value, COUNT(*) AS occurrences FROM base_contents
WHERE production_type IS NOT NULL AND production_type NOT IN ('Original Studio', 'Achat') GROUP BY production_type
UNION ALL
SELECT 'base_users' AS model, 'country' AS column_name, country AS value, COUNT(*) AS occurrences FROM base_users
WHERE country IS NOT NULL AND country NOT IN ('FR', 'BE', 'CH', 'LU') GROUP BY country
UNION ALL
SELECT 'base_users' AS model, 'subscription_type' AS column_name, subscription_type AS value, COUNT(*) AS occurrences FROM base_users
WHERE subscription_type IS NOT NULL AND subscription_type NOT IN ('Gratuit') GROUP BY subscription_type
UNION ALL
SELECT 'base_social_mentions' AS model, 'platform' AS column_name, platform AS value, COUNT(*) AS occurrences FROM base_social_mentions
WHERE platform IS NOT NULL AND platform NOT IN ('Twitter', 'Facebook', 'TikTok', 'Instagram') GROUP BY platform
