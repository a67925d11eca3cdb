-- requires: fct_listings_daily
SELECT * FROM fct_listings_daily
