SELECT listing_id, reservation_id, CAST(date AS DATE) AS date,
       CASE lower(available) WHEN 't' THEN true WHEN 'f' THEN false END AS is_available,
       reservation_id IS NOT NULL AS has_reservation,
       CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(10,2)) AS price_usd,
       minimum_nights, maximum_nights,
       CAST(listing_id AS VARCHAR) || '_' || CAST(CAST(date AS DATE) AS VARCHAR) AS primary_key
FROM calendar
