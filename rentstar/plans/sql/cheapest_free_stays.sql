-- requires: fct_listings_daily, dim_listings
WITH free AS (
    SELECT f.listing_id, l.neighborhood, f.date, f.price_usd
    FROM fct_listings_daily f JOIN dim_listings l ON f.listing_id = l.listing_id
    WHERE NOT f.has_reservation AND f.price_usd IS NOT NULL AND l.neighborhood IS NOT NULL
      AND l.accommodates >= 4 AND l.minimum_nights <= 7 AND l.maximum_nights >= 7
), offers AS (
    SELECT a.neighborhood, a.date AS check_in, a.listing_id, sum(b.price_usd) AS cost
    FROM free a JOIN free b ON a.listing_id = b.listing_id AND b.date BETWEEN a.date AND a.date + 6
    GROUP BY ALL HAVING count(*) = 7
)
SELECT neighborhood, check_in, count(*) AS offers, arg_min(listing_id, (cost, listing_id)) AS listing_id,
       CAST(min(cost) AS DECIMAL(20, 2)) AS total_usd, CAST(sum(cost) AS DOUBLE) / count(*) AS avg_total_usd
FROM offers GROUP BY ALL
