-- requires: fct_listings_daily
WITH long AS (
    UNPIVOT (SELECT listing_id, CAST(date_trunc('month', date) AS DATE) AS month, has_air_conditioning,
                    has_lockbox, has_keypad, has_first_aid_kit, has_wifi, has_heating, has_kitchen
             FROM fct_listings_daily)
    ON has_air_conditioning, has_lockbox, has_keypad, has_first_aid_kit, has_wifi, has_heating, has_kitchen
    INTO NAME amenity VALUE on_day
)
SELECT amenity, month, count(*) AS listing_days, count(*) FILTER (WHERE on_day) AS days_with_amenity,
       CAST(count(*) FILTER (WHERE on_day) AS DOUBLE) / count(*) AS share,
       count(DISTINCT listing_id) FILTER (WHERE on_day) AS listings_with_amenity
FROM long GROUP BY 1, 2
