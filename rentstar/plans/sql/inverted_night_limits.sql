SELECT listing_id, CAST(date AS DATE) AS date, minimum_nights, maximum_nights, maximum_nights AS smaller_limit
FROM (SELECT DISTINCT * FROM calendar)
WHERE minimum_nights IS NOT NULL AND maximum_nights IS NOT NULL AND minimum_nights > maximum_nights
