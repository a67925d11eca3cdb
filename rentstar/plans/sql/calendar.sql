-- Stands in for the calendar table: the latest version of every listing-day of the snapshots.
SELECT listing_id, date, available, reservation_id, price, minimum_nights, maximum_nights FROM calendar_snapshots
QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY CAST(scraped_at AS TIMESTAMP) DESC, version_id DESC) = 1
