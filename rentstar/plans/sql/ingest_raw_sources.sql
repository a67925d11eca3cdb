SELECT 'listings' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM listings
UNION ALL SELECT 'calendar', count(*), count(*) FROM calendar
UNION ALL SELECT 'generated_reviews', count(*), count(*) FROM generated_reviews
UNION ALL SELECT 'amenities_changelog', count(*), count(*) FROM amenities_changelog
