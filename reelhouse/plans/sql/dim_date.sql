-- Calendar 2020-01-01 .. 2030-12-30.
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_sk, d AS full_date, CAST(year(d) AS BIGINT) AS year,
       CAST(quarter(d) AS BIGINT) AS quarter, CAST(month(d) AS BIGINT) AS month,
       CAST(strftime(d, '%U') AS BIGINT) AS week_number, strftime(d, '%A') AS day_of_week,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(g AS DATE) AS d FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-30', INTERVAL 1 DAY) t(g)) s
