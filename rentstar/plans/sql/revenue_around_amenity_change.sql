-- requires: fct_listings_daily, amenity_flag_transitions
WITH flags AS (
    UNPIVOT (SELECT listing_id, date, has_reservation, revenue_usd, has_air_conditioning, has_lockbox, has_keypad,
                    has_first_aid_kit, has_wifi, has_heating, has_kitchen FROM fct_listings_daily)
    ON has_air_conditioning, has_lockbox, has_keypad, has_first_aid_kit, has_wifi, has_heating, has_kitchen
    INTO NAME amenity VALUE is_on
), around AS (
    SELECT t.listing_id, t.date, t.amenity, t.now_on, f.date >= t.date AS after, f.is_on, f.has_reservation, f.revenue_usd
    FROM amenity_flag_transitions t JOIN flags f
      ON f.listing_id = t.listing_id AND f.amenity = t.amenity AND f.date BETWEEN t.date - 28 AND t.date + 27
), counted AS (
    SELECT listing_id, date, amenity, now_on FROM around GROUP BY ALL
    HAVING count(*) = 56 AND count(DISTINCT is_on) FILTER (after) = 1 AND count(DISTINCT is_on) FILTER (NOT after) = 1
), pooled AS (
    SELECT amenity, now_on, count(*) // 56 AS transitions,
           avg(CAST(has_reservation AS INTEGER)) FILTER (NOT after) AS occupancy_before,
           avg(CAST(has_reservation AS INTEGER)) FILTER (after) AS occupancy_after,
           avg(CAST(revenue_usd AS DOUBLE)) FILTER (NOT after) AS revenue_before,
           avg(CAST(revenue_usd AS DOUBLE)) FILTER (after) AS revenue_after
    FROM around JOIN counted USING (listing_id, date, amenity, now_on) GROUP BY ALL
)
SELECT *, revenue_after / NULLIF(revenue_before, 0) - 1 AS revenue_change FROM pooled
