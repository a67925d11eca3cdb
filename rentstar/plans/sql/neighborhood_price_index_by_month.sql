-- requires: fct_listings_daily, dim_listings
WITH m AS (
    SELECT d.neighborhood, CAST(date_trunc('month', f.date) AS DATE) AS month, count(*) AS price_days,
           avg(CAST(f.price_usd AS DOUBLE)) AS avg_price
    FROM fct_listings_daily f JOIN dim_listings d USING (listing_id)
    WHERE f.price_usd IS NOT NULL AND d.neighborhood IS NOT NULL
    GROUP BY 1, 2
)
SELECT neighborhood, month, price_days, avg_price,
       avg_price / first_value(avg_price) OVER (PARTITION BY neighborhood ORDER BY month) * 100 AS price_index
FROM m
