-- Per distinct calendar listing and day: reservation flag, price and revenue.
SELECT
    listing_id,
    CAST(date AS DATE) AS date,
    reservation_id IS NOT NULL AS has_reservation,
    CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(10,2)) AS price_usd,
    CASE WHEN reservation_id IS NOT NULL
         THEN CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(10,2))
         ELSE CAST(0 AS DECIMAL(10,2)) END AS revenue_usd
FROM (SELECT DISTINCT * FROM calendar)
