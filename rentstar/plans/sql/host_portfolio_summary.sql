-- requires: fct_listings_daily, dim_listings
SELECT d.host_id,
       count(DISTINCT d.listing_id) AS listings,
       count(DISTINCT d.neighborhood) AS neighborhoods,
       count(f.listing_id) AS listing_days,
       count(*) FILTER (WHERE f.has_reservation) AS reserved_days,
       CAST(coalesce(sum(f.revenue_usd), 0) AS DECIMAL(20,2)) AS revenue_usd
FROM dim_listings d LEFT JOIN fct_listings_daily f ON f.listing_id = d.listing_id
WHERE d.host_id IS NOT NULL
GROUP BY d.host_id
