-- requires: listings_known
WITH arrays AS (
    SELECT id AS listing_id, from_json(amenities, '["VARCHAR"]') AS arr
    FROM listings_known WHERE amenities IS NOT NULL
), positions AS (
    SELECT listing_id, arr, unnest(generate_series(1, len(arr))) AS pos FROM arrays
)
SELECT listing_id, CAST(pos - 1 AS INTEGER) AS position, arr[pos] AS amenity FROM positions
