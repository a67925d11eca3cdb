-- requires: fct_listings_daily
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) AS listing_days,
       count(*) FILTER (WHERE has_reservation) AS reserved_days,
       CAST(sum(revenue_usd) AS DECIMAL(20,2)) AS revenue_usd,
       CAST(sum(revenue_usd) AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE has_reservation AND revenue_usd IS NOT NULL), 0) AS adr,
       CAST(sum(revenue_usd) AS DOUBLE) / count(*) AS revpar
FROM fct_listings_daily GROUP BY 1
