-- requires: listings_known
SELECT id AS listing_id, coalesce(upper(amenities) LIKE '%POOL%', false) AS matches FROM listings_known
