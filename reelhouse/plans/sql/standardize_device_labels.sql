-- Device and OS spellings mapped to the canonical labels.
SELECT session_id,
       CASE device_type WHEN 'tv connectée' THEN 'télévision connectée' WHEN 'smart tv' THEN 'télévision connectée'
            WHEN 'ordinateur' THEN 'pc' WHEN 'mobile' THEN 'smartphone' WHEN 'tablet' THEN 'tablette'
            WHEN 'console' THEN 'console de jeux' ELSE device_type END AS device_type,
       CASE os WHEN 'androidtv' THEN 'android tv' WHEN 'windows 11' THEN 'windows' WHEN 'win' THEN 'windows'
            WHEN 'mac os' THEN 'macos' WHEN 'ipados' THEN 'ios' WHEN 'ps5' THEN 'playstation os'
            WHEN 'xbox' THEN 'xbox os' ELSE os END AS os
FROM base_viewing_logs
