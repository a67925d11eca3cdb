-- requires: fact_with_reservations
SELECT reservation_id, listing_id, min(date) AS check_in, max(date) AS last_night,
       count(DISTINCT date) AS nights,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS gaps,
       CAST(sum(revenue_usd) AS DECIMAL(20,2)) AS revenue_usd
FROM fact_with_reservations WHERE reservation_id IS NOT NULL
GROUP BY reservation_id, listing_id
