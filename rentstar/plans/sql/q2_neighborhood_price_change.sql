-- requires: listing_price_change_between_dates
SELECT neighborhood,
       CAST(round(avg(CAST(price_change AS DECIMAL(38,10))), 6) AS DECIMAL(15,6)) AS avg_price_increase,
       count(DISTINCT listing_id) AS listing_count
FROM listing_price_change_between_dates
WHERE neighborhood IS NOT NULL
GROUP BY neighborhood ORDER BY avg_price_increase DESC
