-- requires: fct_listings_daily, dim_listings
SELECT d.neighborhood, CAST(date_trunc('month', f.date) AS DATE) AS month,
       count(*) AS listing_days,
       count(*) FILTER (WHERE f.has_reservation) AS reserved_days,
       CAST(count(*) FILTER (WHERE f.has_reservation) AS DOUBLE) / count(*) AS occupancy_rate,
       CAST(sum(f.revenue_usd) AS DECIMAL(20,2)) AS revenue_usd
FROM fct_listings_daily f JOIN dim_listings d USING (listing_id)
WHERE d.neighborhood IS NOT NULL
GROUP BY 1, 2
