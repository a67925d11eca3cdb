-- requires: dim_listings
SELECT listing_id, last_review_date,
       CAST(DATE '2022-12-31' - last_review_date AS INTEGER) AS days_since_last_review,
       CAST(12 * (2022 - year(last_review_date)) + (12 - month(last_review_date)) AS INTEGER) AS months_since_last_review
FROM dim_listings
WHERE last_review_date IS NULL OR last_review_date < DATE '2022-12-31' - INTERVAL 365 DAY
