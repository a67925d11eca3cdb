-- requires: listings_known
WITH priced AS (
    SELECT id, neighborhood, room_type, accommodates,
           CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(10,2)) AS price_usd,
           CASE WHEN amenities IS NULL THEN CAST([] AS VARCHAR[])
                ELSE list_distinct(list_transform(from_json(amenities, '["VARCHAR"]'), lambda n: lower(trim(n)))) END AS names
    FROM listings_known
), pairs AS (
    SELECT a.id, a.price_usd, b.id AS other, b.price_usd AS other_price,
           len(list_intersect(a.names, b.names)) AS common, len(a.names) + len(b.names) AS total
    FROM priced a JOIN priced b
      ON a.neighborhood = b.neighborhood AND a.room_type = b.room_type AND a.accommodates = b.accommodates
     AND a.id <> b.id AND b.price_usd IS NOT NULL
), best AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY common / greatest(total - common, 1) DESC, other) <= 10
)
SELECT id AS listing_id, price_usd, count(*) AS similar_listings, CAST(sum(other_price) AS DOUBLE) / count(*) AS similar_price_usd,
       CAST(price_usd AS DOUBLE) / NULLIF(CAST(sum(other_price) AS DOUBLE) / count(*), 0) - 1 AS price_gap
FROM best GROUP BY id, price_usd
