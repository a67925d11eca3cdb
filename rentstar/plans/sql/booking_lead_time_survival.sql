-- requires: listings_known
WITH versions AS (
    SELECT listing_id, CAST(date AS DATE) AS day, CAST(scraped_at AS TIMESTAMP) AS seen, reservation_id IS NOT NULL AS reserved,
           CAST(date AS DATE) - CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS ahead
    FROM calendar_snapshots WHERE CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) <= CAST(date AS DATE)
    QUALIFY row_number() OVER (PARTITION BY listing_id, date, scraped_at ORDER BY version_id DESC) = 1
), nights AS (
    SELECT listing_id, day, arg_min(reserved, seen) AS reserved_first, arg_min(ahead, seen) AS enters, bool_or(reserved) AS booked,
           coalesce(arg_min(ahead, seen) FILTER (reserved), arg_max(ahead, seen)) AS leaves
    FROM versions GROUP BY ALL
), watched AS (
    SELECT l.neighborhood, n.* FROM nights n JOIN listings_known l ON n.listing_id = l.id
    WHERE NOT reserved_first AND l.neighborhood IS NOT NULL
), steps AS (
    SELECT d.neighborhood, d.days_ahead, count(*) AS nights_at_risk, count(*) FILTER (w.leaves = d.days_ahead AND w.booked) AS nights_booked
    FROM (SELECT DISTINCT neighborhood, leaves AS days_ahead FROM watched WHERE booked) d
    JOIN watched w ON w.neighborhood = d.neighborhood AND w.enters > d.days_ahead AND w.leaves <= d.days_ahead
    GROUP BY ALL
)
SELECT neighborhood, CAST(days_ahead AS INTEGER) AS days_ahead, nights_at_risk, nights_booked,
       product(1 - nights_booked / nights_at_risk) OVER (PARTITION BY neighborhood ORDER BY days_ahead DESC) AS share_open
FROM steps WHERE nights_booked > 0
