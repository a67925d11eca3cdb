-- requires: listings_known
WITH rows AS (
    SELECT DISTINCT c.* FROM calendar c
    WHERE c.listing_id IN (SELECT id FROM listings_known)
      AND CAST(c.date AS DATE) >= DATE '2021-01-01' AND CAST(c.date AS DATE) < DATE '2022-12-31'
), days AS (
    SELECT listing_id, CAST(date AS DATE) AS day,
           bool_or(reservation_id IS NOT NULL) AS reserved,
           bool_or(lower(available) = 'f' AND reservation_id IS NULL) AS blocked,
           bool_or(available IS NULL OR lower(available) NOT IN ('t', 'f')) AS unknown
    FROM rows GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS listing_days,
       count(*) FILTER (WHERE reserved) AS reserved_days,
       count(*) FILTER (WHERE blocked) AS blocked_days,
       count(*) FILTER (WHERE unknown) AS unknown_flag_days
FROM days GROUP BY 1
