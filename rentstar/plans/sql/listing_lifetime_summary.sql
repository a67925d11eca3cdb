-- requires: fct_listings_daily, dim_listings
SELECT d.listing_id, min(f.date) AS first_date, max(f.date) AS last_date,
       count(f.listing_id) AS listing_days,
       count(*) FILTER (WHERE f.has_reservation) AS reserved_days,
       CAST(coalesce(sum(f.revenue_usd), 0) AS DECIMAL(20,2)) AS revenue_usd,
       CAST(count(*) FILTER (WHERE f.has_reservation) AS DOUBLE) / NULLIF(count(f.listing_id), 0) AS occupancy_rate,
       avg(CAST(f.price_usd AS DOUBLE)) AS avg_price_usd
FROM dim_listings d LEFT JOIN fct_listings_daily f ON f.listing_id = d.listing_id
GROUP BY d.listing_id
