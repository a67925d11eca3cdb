-- requires: fct_listings_daily
WITH long AS (
    UNPIVOT (SELECT has_reservation, revenue_usd, has_air_conditioning, has_lockbox, has_keypad,
                    has_first_aid_kit, has_wifi, has_heating, has_kitchen FROM fct_listings_daily)
    ON has_air_conditioning, has_lockbox, has_keypad, has_first_aid_kit, has_wifi, has_heating, has_kitchen
    INTO NAME amenity VALUE has_it
), g AS (
    SELECT amenity,
           count(*) FILTER (WHERE has_it) AS days_with,
           count(*) FILTER (WHERE NOT has_it) AS days_without,
           CAST(count(*) FILTER (WHERE has_it AND has_reservation) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE has_it), 0) AS occupancy_with,
           CAST(count(*) FILTER (WHERE NOT has_it AND has_reservation) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE NOT has_it), 0) AS occupancy_without,
           avg(CAST(revenue_usd AS DOUBLE)) FILTER (WHERE has_it) AS avg_revenue_with,
           avg(CAST(revenue_usd AS DOUBLE)) FILTER (WHERE NOT has_it) AS avg_revenue_without
    FROM long GROUP BY amenity
)
SELECT amenity, days_with, days_without, occupancy_with, occupancy_without, avg_revenue_with, avg_revenue_without,
       avg_revenue_with / NULLIF(avg_revenue_without, 0) - 1 AS revenue_lift
FROM g
