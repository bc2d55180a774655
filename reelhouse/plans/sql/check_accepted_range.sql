-- Ages outside 13..70 and completion rates outside 0..1.
SELECT 'base_users' AS model, 'age' AS column_name, user_id AS row_key, CAST(age AS DOUBLE) AS value
FROM base_users WHERE age IS NOT NULL AND (age < 13 OR age > 70)
UNION ALL
SELECT 'viewing_enriched', 'completion_rate', session_id, completion_rate
FROM viewing_enriched WHERE completion_rate IS NOT NULL AND (completion_rate < 0 OR completion_rate > 1)
