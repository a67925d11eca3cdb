WITH rows AS (
    SELECT DISTINCT listing_id, CAST(change_at AS TIMESTAMP) AS change_at, amenities
    FROM amenities_changelog WHERE change_at IS NOT NULL
)
SELECT listing_id, date_trunc('hour', change_at) AS window_start,
       date_trunc('hour', change_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS syncs, count(DISTINCT amenities) AS changed_lists
FROM rows GROUP BY 1, 2, 3
