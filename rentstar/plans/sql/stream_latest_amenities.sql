SELECT listing_id, CAST(change_at AS TIMESTAMP) AS change_at, amenities
FROM amenities_changelog WHERE change_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id
    ORDER BY CAST(change_at AS TIMESTAMP) DESC, (amenities IS NOT NULL) DESC, amenities DESC) = 1
