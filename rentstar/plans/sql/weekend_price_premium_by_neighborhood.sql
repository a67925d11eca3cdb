-- requires: fct_listings_daily, dim_listings
WITH g AS (
    SELECT d.neighborhood,
           avg(CAST(f.price_usd AS DOUBLE)) FILTER (WHERE dayofweek(f.date) IN (0, 6)) AS weekend_avg_price,
           avg(CAST(f.price_usd AS DOUBLE)) FILTER (WHERE dayofweek(f.date) NOT IN (0, 6)) AS weekday_avg_price
    FROM fct_listings_daily f JOIN dim_listings d USING (listing_id)
    WHERE f.price_usd IS NOT NULL AND d.neighborhood IS NOT NULL
    GROUP BY 1
)
SELECT neighborhood, weekend_avg_price, weekday_avg_price,
       weekend_avg_price / NULLIF(weekday_avg_price, 0) - 1 AS premium
FROM g
