-- requires: fct_listings_daily
SELECT f.*, c.reservation_id
FROM fct_listings_daily f
JOIN (SELECT DISTINCT listing_id, CAST(date AS DATE) AS date, reservation_id FROM calendar) c
  ON c.listing_id = f.listing_id AND c.date = f.date
