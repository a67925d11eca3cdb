WITH rows AS (
    SELECT DISTINCT listing_id, CAST(change_at AS TIMESTAMP) AS change_at, amenities
    FROM amenities_changelog WHERE change_at IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                   WHEN amenities IS NOT DISTINCT FROM lag(amenities) OVER w THEN 0
                   ELSE 1 END AS starts
    FROM rows WINDOW w AS (PARTITION BY listing_id ORDER BY change_at, amenities ASC NULLS FIRST)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY listing_id ORDER BY change_at, amenities ASC NULLS FIRST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period_no
    FROM marked
), periods AS (
    SELECT listing_id, period_no, min(change_at) AS valid_from, any_value(amenities) AS amenities, count(*) AS syncs
    FROM numbered GROUP BY listing_id, period_no
)
SELECT listing_id, valid_from,
       lead(valid_from) OVER (PARTITION BY listing_id ORDER BY period_no) AS valid_to,
       amenities, syncs
FROM periods
