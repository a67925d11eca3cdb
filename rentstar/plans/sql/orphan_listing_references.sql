WITH known AS (SELECT DISTINCT id FROM listings WHERE id IS NOT NULL)
SELECT 'calendar' AS table_name, listing_id, count(*) AS row_count FROM calendar
WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM known) GROUP BY listing_id
UNION ALL
SELECT 'generated_reviews', listing_id, count(*) FROM generated_reviews
WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM known) GROUP BY listing_id
UNION ALL
SELECT 'amenities_changelog', listing_id, count(*) FROM amenities_changelog
WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM known) GROUP BY listing_id
