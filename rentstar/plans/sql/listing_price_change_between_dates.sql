-- requires: fct_listings_daily, listings_known
SELECT a.listing_id, l.neighborhood, a.price_usd AS price_d0, b.price_usd AS price_d1,
       CAST(b.price_usd - a.price_usd AS DECIMAL(11,2)) AS price_change
FROM fct_listings_daily a
JOIN fct_listings_daily b ON a.listing_id = b.listing_id
LEFT JOIN listings_known l ON l.id = a.listing_id
WHERE a.date = DATE '2021-07-12' AND b.date = DATE '2022-07-11'
  AND a.price_usd IS NOT NULL AND b.price_usd IS NOT NULL
