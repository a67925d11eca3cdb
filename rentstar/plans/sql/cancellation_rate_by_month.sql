WITH final AS (
    SELECT listing_id, date, reservation_id FROM calendar_snapshots
    QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY CAST(scraped_at AS TIMESTAMP) DESC, version_id DESC) = 1
), stays AS (
    SELECT listing_id, reservation_id, min(CAST(date AS DATE)) AS check_in
    FROM calendar_snapshots WHERE reservation_id IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT s.*, NOT EXISTS (SELECT 1 FROM final f WHERE f.listing_id = s.listing_id AND f.reservation_id = s.reservation_id) AS gone
    FROM stays s
)
SELECT CAST(date_trunc('month', check_in) AS DATE) AS month, count(*) AS stays,
       count(*) FILTER (gone) AS cancelled_stays, count(*) FILTER (gone) / count(*) AS cancellation_rate
FROM marked GROUP BY ALL
