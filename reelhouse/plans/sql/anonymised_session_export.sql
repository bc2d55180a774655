-- Sessions with the traits of their viewers, blurred until at least five viewers share them.
WITH banded AS (
    SELECT *, user_country AS country,
           CASE WHEN user_age BETWEEN 3 AND 5 THEN '3-5' WHEN user_age BETWEEN 6 AND 8 THEN '6-8'
                WHEN user_age BETWEEN 9 AND 12 THEN '9-12' WHEN user_age BETWEEN 13 AND 17 THEN '13-17'
                WHEN user_age BETWEEN 18 AND 25 THEN '18-25' WHEN user_age BETWEEN 26 AND 35 THEN '26-35'
                WHEN user_age BETWEEN 36 AND 50 THEN '36-50' WHEN user_age BETWEEN 51 AND 70 THEN '51-70' ELSE 'other' END AS band
    FROM viewing_enriched
), viewer AS (
    SELECT DISTINCT user_id, country, band FROM banded
), once AS (
    SELECT *, COUNT(*) OVER (PARTITION BY country, band) < 5 AS rare FROM viewer
), twice AS (
    SELECT *, rare AND COUNT(*) OVER (PARTITION BY rare, band) < 5 AS alone FROM once
), decided AS (
    SELECT *, alone AND COUNT(*) OVER (PARTITION BY alone) < 5 AS withheld FROM twice
)
SELECT CASE WHEN rare THEN '*' ELSE d.country END AS country, CASE WHEN alone THEN '*' ELSE d.band END AS age_band,
       content_id, viewing_date, device_type, view_duration_minutes, completion_rate
FROM banded b JOIN decided d USING (user_id) WHERE NOT withheld
