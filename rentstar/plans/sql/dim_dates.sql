SELECT md5(CAST(d AS VARCHAR)) AS date_key, d AS date
FROM (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2022-12-30', INTERVAL 1 DAY)) AS DATE) AS d)
