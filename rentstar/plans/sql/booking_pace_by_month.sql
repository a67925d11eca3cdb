WITH versions AS (
    SELECT listing_id, CAST(date AS DATE) AS day, CAST(scraped_at AS TIMESTAMP) AS seen, version_id, reservation_id,
           CAST(date AS DATE) - CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS ahead
    FROM calendar_snapshots
), final AS (
    SELECT listing_id, day, reservation_id IS NOT NULL AS reserved FROM versions
    QUALIFY row_number() OVER (PARTITION BY listing_id, day ORDER BY seen DESC, version_id DESC) = 1
), weekly AS (
    SELECT listing_id, day, CAST(ahead // 7 AS INTEGER) AS weeks_ahead, reservation_id IS NOT NULL AS reserved
    FROM versions WHERE ahead >= 0
    QUALIFY row_number() OVER (PARTITION BY listing_id, day, ahead // 7 ORDER BY seen DESC, version_id DESC) = 1
)
SELECT CAST(date_trunc('month', w.day) AS DATE) AS month, w.weeks_ahead, count(*) AS listing_days,
       count(*) FILTER (w.reserved) AS reserved_days,
       count(*) FILTER (w.reserved) / count(*) AS occupancy_then,
       count(*) FILTER (f.reserved) / count(*) AS occupancy_final
FROM weekly w JOIN final f ON w.listing_id = f.listing_id AND w.day = f.day
GROUP BY ALL
