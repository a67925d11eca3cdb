-- requires: listings_known
-- The amenity list in force per calendar listing-day, by an ASOF join on the
-- day a change takes effect, with the listing's own list as fallback.
WITH days AS (
    SELECT DISTINCT listing_id, CAST(date AS DATE) AS date FROM calendar
), changes AS (
    SELECT listing_id, CAST(change_at AS TIMESTAMP) AS change_at,
           CAST(CAST(change_at AS TIMESTAMP) AS DATE) AS change_day, amenities
    FROM amenities_changelog
    WHERE change_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, CAST(CAST(change_at AS TIMESTAMP) AS DATE)
        ORDER BY CAST(change_at AS TIMESTAMP) DESC, (amenities IS NOT NULL) DESC, amenities DESC) = 1
), matched AS (
    SELECT d.listing_id, d.date, c.change_at, c.amenities
    FROM days d ASOF LEFT JOIN changes c
      ON d.listing_id = c.listing_id AND d.date >= c.change_day
)
SELECT m.listing_id, m.date,
       coalesce(m.amenities, l.amenities) AS amenities_array,
       m.change_at AS amenities_effective_at
FROM matched m LEFT JOIN listings_known l ON l.id = m.listing_id
