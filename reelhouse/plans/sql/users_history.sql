-- Type-2 history of accounts over all user snapshots.
WITH per AS (
    SELECT ingestion_date, user_id, registration_date, country, age, subscription_type FROM (
        SELECT *, row_number() OVER (PARTITION BY ingestion_date, user_id ORDER BY registration_date ASC NULLS FIRST,
                                     country ASC NULLS FIRST, age ASC NULLS FIRST, subscription_type ASC NULLS FIRST) AS rn
        FROM (SELECT trim(user_id, {ws}) AS user_id, registration_date, upper(trim(country, {ws})) AS country, age,
                     trim(subscription_type, {ws}) AS subscription_type, ingestion_date
              FROM users WHERE user_id IS NOT NULL AND registration_date IS NOT NULL AND age IS NOT NULL) t
    ) r WHERE rn = 1
), days AS (
    SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS idx FROM (SELECT DISTINCT ingestion_date FROM users) d
), marked AS (
    SELECT p.*, d.idx,
           CASE WHEN lag(d.idx) OVER w IS NULL OR lag(d.idx) OVER w <> d.idx - 1
                     OR lag(p.registration_date) OVER w IS DISTINCT FROM p.registration_date
                     OR lag(p.country) OVER w IS DISTINCT FROM p.country
                     OR lag(p.age) OVER w IS DISTINCT FROM p.age
                     OR lag(p.subscription_type) OVER w IS DISTINCT FROM p.subscription_type THEN 1 ELSE 0 END AS new_version
    FROM per p JOIN days d ON p.ingestion_date = d.ingestion_date
    WINDOW w AS (PARTITION BY p.user_id ORDER BY d.idx)
), versioned AS (
    SELECT *, SUM(new_version) OVER (PARTITION BY user_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM marked
), v AS (
    SELECT user_id, version, MIN(ingestion_date) AS valid_from, MAX(idx) AS last_idx,
           any_value(registration_date) AS registration_date, any_value(country) AS country,
           any_value(age) AS age, any_value(subscription_type) AS subscription_type
    FROM versioned GROUP BY user_id, version
)
SELECT v.user_id, v.valid_from, d.ingestion_date AS valid_to, d.ingestion_date IS NULL AS is_current,
       v.registration_date, v.country, v.age, v.subscription_type
FROM v LEFT JOIN days d ON d.idx = v.last_idx + 1
