-- requires: fct_listings_daily
-- Runs found by comparing each free day with the previous free day.
WITH free AS (
    SELECT listing_id, date,
           CASE WHEN lag(date) OVER (PARTITION BY listing_id ORDER BY date) = date - INTERVAL 1 DAY
                THEN 0 ELSE 1 END AS starts
    FROM fct_listings_daily WHERE NOT has_reservation
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY listing_id ORDER BY date) AS run_no FROM free
)
SELECT listing_id, min(date) AS start_date, max(date) AS end_date, count(*) AS run_days
FROM numbered GROUP BY listing_id, run_no
