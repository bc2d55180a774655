-- Spelled-out country names mapped to two-letter codes.
SELECT user_id,
       CASE country WHEN 'FRANCE' THEN 'FR' WHEN 'BELGIQUE' THEN 'BE' WHEN 'SUISSE' THEN 'CH'
            WHEN 'LUXEMBOURG' THEN 'LU' WHEN 'ALLEMAGNE' THEN 'DE' WHEN 'ITALIE' THEN 'IT'
            WHEN 'ESPAGNE' THEN 'ES' WHEN 'PAYS-BAS' THEN 'NL' WHEN 'NORVÈGE' THEN 'NO' ELSE country END AS country
FROM base_users
