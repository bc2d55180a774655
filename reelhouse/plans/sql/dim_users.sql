-- User dimension with whole days from registration to 2026-12-01.
SELECT md5(user_id) AS user_sk, user_id, country, age,
       CAST(date_diff('day', registration_date, DATE '2026-12-01') AS BIGINT) AS days_since_registration
FROM base_users
