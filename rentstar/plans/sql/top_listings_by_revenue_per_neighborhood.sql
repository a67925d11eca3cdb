-- requires: fct_listings_daily, dim_listings
WITH per AS (
    SELECT d.neighborhood, d.listing_id,
           CAST(coalesce((SELECT sum(f.revenue_usd) FROM fct_listings_daily f WHERE f.listing_id = d.listing_id), 0) AS DECIMAL(20,2)) AS revenue_usd
    FROM dim_listings d WHERE d.neighborhood IS NOT NULL
)
SELECT neighborhood, CAST(rank AS INTEGER) AS rank, listing_id, revenue_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY neighborhood ORDER BY revenue_usd DESC, listing_id) AS rank FROM per)
WHERE rank <= 10
