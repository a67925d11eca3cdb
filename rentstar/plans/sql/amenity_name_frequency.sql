-- requires: listings_known
WITH names AS (
    SELECT DISTINCT id, lower(trim(n)) AS amenity
    FROM (SELECT id, unnest(from_json(amenities, '["VARCHAR"]')) AS n
          FROM listings_known WHERE amenities IS NOT NULL)
)
SELECT amenity, count(*) AS listing_count,
       CAST(count(*) AS DOUBLE) / (SELECT count(DISTINCT id) FROM listings_known) AS share_of_listings
FROM names GROUP BY amenity
