-- requires: fct_listings_daily
SELECT listing_id, date, previous_date, previous_price, price,
       CAST(price - previous_price AS DECIMAL(11,2)) AS change
FROM (
    SELECT listing_id, date, price_usd AS price,
           lag(date) OVER w AS previous_date, lag(price_usd) OVER w AS previous_price
    FROM fct_listings_daily WINDOW w AS (PARTITION BY listing_id ORDER BY date))
WHERE price IS NOT NULL AND previous_price IS NOT NULL AND price <> previous_price
