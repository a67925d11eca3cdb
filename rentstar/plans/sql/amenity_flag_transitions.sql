-- requires: fct_listings_daily
WITH prev AS (
    SELECT listing_id, date, lag(date) OVER w AS previous_date,
           has_air_conditioning AS a1, lag(has_air_conditioning) OVER w AS b1,
           has_lockbox AS a2, lag(has_lockbox) OVER w AS b2,
           has_keypad AS a3, lag(has_keypad) OVER w AS b3,
           has_first_aid_kit AS a4, lag(has_first_aid_kit) OVER w AS b4,
           has_wifi AS a5, lag(has_wifi) OVER w AS b5,
           has_heating AS a6, lag(has_heating) OVER w AS b6,
           has_kitchen AS a7, lag(has_kitchen) OVER w AS b7
    FROM fct_listings_daily WINDOW w AS (PARTITION BY listing_id ORDER BY date)
)
SELECT listing_id, date, previous_date, 'has_air_conditioning' AS amenity, a1 AS now_on FROM prev WHERE previous_date IS NOT NULL AND a1 IS DISTINCT FROM b1
UNION ALL SELECT listing_id, date, previous_date, 'has_lockbox', a2 FROM prev WHERE previous_date IS NOT NULL AND a2 IS DISTINCT FROM b2
UNION ALL SELECT listing_id, date, previous_date, 'has_keypad', a3 FROM prev WHERE previous_date IS NOT NULL AND a3 IS DISTINCT FROM b3
UNION ALL SELECT listing_id, date, previous_date, 'has_first_aid_kit', a4 FROM prev WHERE previous_date IS NOT NULL AND a4 IS DISTINCT FROM b4
UNION ALL SELECT listing_id, date, previous_date, 'has_wifi', a5 FROM prev WHERE previous_date IS NOT NULL AND a5 IS DISTINCT FROM b5
UNION ALL SELECT listing_id, date, previous_date, 'has_heating', a6 FROM prev WHERE previous_date IS NOT NULL AND a6 IS DISTINCT FROM b6
UNION ALL SELECT listing_id, date, previous_date, 'has_kitchen', a7 FROM prev WHERE previous_date IS NOT NULL AND a7 IS DISTINCT FROM b7
