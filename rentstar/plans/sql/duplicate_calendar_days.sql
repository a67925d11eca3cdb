SELECT listing_id, CAST(date AS DATE) AS date, count(*) AS row_count,
       count(DISTINCT (available, reservation_id, price, minimum_nights, maximum_nights)) AS distinct_versions
FROM calendar WHERE listing_id IS NOT NULL AND date IS NOT NULL
GROUP BY listing_id, date HAVING count(*) > 1
