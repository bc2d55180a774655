-- Accounts added, removed or changed between the two newest user snapshots.
WITH o AS (SELECT user_id, registration_date, country, age, subscription_type FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY registration_date ASC NULLS FIRST, country ASC NULLS FIRST,
                                     age ASC NULLS FIRST, subscription_type ASC NULLS FIRST) AS rn
        FROM (SELECT trim(user_id, {ws}) AS user_id, registration_date, upper(trim(country, {ws})) AS country, age,
                     trim(subscription_type, {ws}) AS subscription_type
              FROM users WHERE ingestion_date = DATE '2026-11-30' AND user_id IS NOT NULL AND registration_date IS NOT NULL AND age IS NOT NULL) t
    ) r WHERE rn = 1),
n AS (SELECT user_id, registration_date, country, age, subscription_type FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY registration_date ASC NULLS FIRST, country ASC NULLS FIRST,
                                     age ASC NULLS FIRST, subscription_type ASC NULLS FIRST) AS rn
        FROM (SELECT trim(user_id, {ws}) AS user_id, registration_date, upper(trim(country, {ws})) AS country, age,
                     trim(subscription_type, {ws}) AS subscription_type
              FROM users WHERE ingestion_date = DATE '2026-12-01' AND user_id IS NOT NULL AND registration_date IS NOT NULL AND age IS NOT NULL) t
    ) r WHERE rn = 1),
j AS (
    SELECT coalesce(o.user_id, n.user_id) AS user_id, o.user_id IS NOT NULL AS in_old, n.user_id IS NOT NULL AS in_new,
           list_filter([CASE WHEN o.registration_date IS DISTINCT FROM n.registration_date THEN 'registration_date' END,
                        CASE WHEN o.country IS DISTINCT FROM n.country THEN 'country' END,
                        CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
                        CASE WHEN o.subscription_type IS DISTINCT FROM n.subscription_type THEN 'subscription_type' END],
                       lambda x: x IS NOT NULL) AS diffs
    FROM o FULL OUTER JOIN n ON o.user_id = n.user_id
)
SELECT user_id,
       CASE WHEN in_old AND NOT in_new THEN 'removed' WHEN in_new AND NOT in_old THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN in_old AND in_new THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j WHERE NOT (in_old AND in_new) OR len(diffs) > 0
