-- Cleaned accounts: latest snapshot, id, registration and age required, country upper-cased,
-- earliest registration per id.
SELECT user_id, registration_date, country, age, subscription_type, ingestion_date, _loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY registration_date ASC NULLS FIRST, country ASC NULLS FIRST, age ASC NULLS FIRST,
                 subscription_type ASC NULLS FIRST, ingestion_date ASC NULLS FIRST) AS rn
    FROM (
        SELECT trim(user_id, {ws}) AS user_id, registration_date, upper(trim(country, {ws})) AS country, age,
               trim(subscription_type, {ws}) AS subscription_type, ingestion_date, localtimestamp AS _loaded_at
        FROM users
        WHERE ingestion_date = (SELECT max(ingestion_date) FROM users)
          AND user_id IS NOT NULL AND registration_date IS NOT NULL AND age IS NOT NULL
    ) t
) r
WHERE rn = 1
