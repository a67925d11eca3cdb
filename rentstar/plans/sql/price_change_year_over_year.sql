-- requires: fct_listings_daily
SELECT a.listing_id, a.date, b.date AS prior_date, b.price_usd AS prior_price, a.price_usd AS price,
       CAST(a.price_usd - b.price_usd AS DECIMAL(11,2)) AS change,
       CAST(a.price_usd - b.price_usd AS DOUBLE) / NULLIF(CAST(b.price_usd AS DOUBLE), 0) AS change_ratio
FROM fct_listings_daily a JOIN fct_listings_daily b
  ON a.listing_id = b.listing_id AND b.date = CAST(a.date - INTERVAL 12 MONTH AS DATE)
WHERE a.price_usd IS NOT NULL AND b.price_usd IS NOT NULL
