-- Most frequent non-null limit per listing (smaller wins a tie), by explicit counting.
WITH rows AS (SELECT DISTINCT * FROM calendar),
mins AS (
    SELECT listing_id, minimum_nights FROM (
        SELECT listing_id, minimum_nights, row_number() OVER (
            PARTITION BY listing_id ORDER BY count(*) DESC, minimum_nights) AS rn
        FROM rows WHERE minimum_nights IS NOT NULL GROUP BY listing_id, minimum_nights)
    WHERE rn = 1
), maxs AS (
    SELECT listing_id, maximum_nights FROM (
        SELECT listing_id, maximum_nights, row_number() OVER (
            PARTITION BY listing_id ORDER BY count(*) DESC, maximum_nights) AS rn
        FROM rows WHERE maximum_nights IS NOT NULL GROUP BY listing_id, maximum_nights)
    WHERE rn = 1
), ids AS (SELECT DISTINCT listing_id FROM rows)
SELECT ids.listing_id,
       CASE WHEN mins.listing_id IS NOT NULL AND maxs.listing_id IS NOT NULL THEN mins.minimum_nights END AS minimum_nights,
       CASE WHEN mins.listing_id IS NOT NULL AND maxs.listing_id IS NOT NULL THEN maxs.maximum_nights END AS maximum_nights
FROM ids LEFT JOIN mins USING (listing_id) LEFT JOIN maxs USING (listing_id)
