-- requires: fct_listings_daily, dim_listings
WITH m AS (
    SELECT d.neighborhood, CAST(date_trunc('month', f.date) AS DATE) AS month,
           CAST(coalesce(sum(f.revenue_usd), 0) AS DECIMAL(20,2)) AS revenue_usd
    FROM fct_listings_daily f JOIN dim_listings d USING (listing_id)
    WHERE d.neighborhood IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue_usd DESC, neighborhood) AS INTEGER) AS rank FROM m
)
SELECT a.neighborhood, a.month, a.revenue_usd, a.rank, b.rank AS previous_rank
FROM r a LEFT JOIN r b ON b.neighborhood = a.neighborhood AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
