-- requires: listings_known
WITH counted AS (SELECT listing_id, count(*) AS n FROM (SELECT DISTINCT * FROM generated_reviews) GROUP BY listing_id)
SELECT l.id AS listing_id, l.number_of_reviews AS declared_reviews,
       coalesce(c.n, 0) AS counted_reviews,
       coalesce(c.n, 0) - l.number_of_reviews AS difference
FROM listings_known l LEFT JOIN counted c ON c.listing_id = l.id
WHERE l.number_of_reviews IS NULL OR l.number_of_reviews <> coalesce(c.n, 0)
