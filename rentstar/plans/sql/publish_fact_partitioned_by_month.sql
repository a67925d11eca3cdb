-- requires: fct_listings_daily
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS row_count FROM fct_listings_daily GROUP BY 1
