-- Documented age group of each cleaned user.
SELECT user_id, age,
       CASE WHEN age BETWEEN 3 AND 5 THEN '3-5' WHEN age BETWEEN 6 AND 8 THEN '6-8'
            WHEN age BETWEEN 9 AND 12 THEN '9-12' WHEN age BETWEEN 13 AND 17 THEN '13-17'
            WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
            WHEN age BETWEEN 36 AND 50 THEN '36-50' WHEN age BETWEEN 51 AND 70 THEN '51-70'
            ELSE 'other' END AS age_band
FROM base_users
