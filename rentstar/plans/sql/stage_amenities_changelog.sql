SELECT listing_id, CAST(change_at AS TIMESTAMP) AS change_at, amenities AS amenities_json, amenities AS amenities_array
FROM amenities_changelog
