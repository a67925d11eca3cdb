-- requires: listings_known, daily_listing_revenue, amenities_in_force_daily
SELECT
    md5(CAST(cm.listing_id AS VARCHAR) || '-' || CAST(cm.date AS VARCHAR)) AS listing_daily_key,
    md5(CAST(cm.listing_id AS VARCHAR)) AS listing_key,
    md5(CAST(cm.date AS VARCHAR)) AS date_key,
    md5(CAST(l.host_id AS VARCHAR)) AS host_key,
    md5(l.neighborhood) AS neighborhood_key,
    cm.listing_id,
    cm.date,
    cm.revenue_usd,
    cm.price_usd,
    cm.has_reservation,
    coalesce(upper(ca.amenities_array) LIKE '%AIR CONDITIONING%', false) AS has_air_conditioning,
    coalesce(upper(ca.amenities_array) LIKE '%LOCKBOX%', false) AS has_lockbox,
    coalesce(upper(ca.amenities_array) LIKE '%KEYPAD%', false) AS has_keypad,
    coalesce(upper(ca.amenities_array) LIKE '%FIRST AID KIT%', false) AS has_first_aid_kit,
    coalesce(upper(ca.amenities_array) LIKE '%WIFI%', false) AS has_wifi,
    coalesce(upper(ca.amenities_array) LIKE '%HEATING%', false) AS has_heating,
    coalesce(upper(ca.amenities_array) LIKE '%KITCHEN%', false) AS has_kitchen,
    CAST(current_timestamp AS TIMESTAMP) AS updated_at
FROM daily_listing_revenue cm
JOIN listings_known l ON l.id = cm.listing_id
LEFT JOIN amenities_in_force_daily ca ON ca.listing_id = cm.listing_id AND ca.date = cm.date
WHERE cm.date >= DATE '2021-01-01' AND cm.date < DATE '2022-12-31'
