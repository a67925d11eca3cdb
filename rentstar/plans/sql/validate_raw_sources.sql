WITH l AS (SELECT * FROM listings),
c AS (SELECT listing_id, CAST(date AS DATE) AS date FROM calendar),
r AS (SELECT listing_id, review_score, CAST(NULLIF(review_date, '') AS DATE) AS review_date FROM generated_reviews),
a AS (SELECT listing_id, CAST(change_at AS TIMESTAMP) AS change_at FROM amenities_changelog),
checks AS (
    SELECT 'listings' AS table_name, 'id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM l WHERE id IS NULL) AS failures
    UNION ALL SELECT 'listings', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM l WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'listings', 'host_id', 'not_null', (SELECT count(*) FROM l WHERE host_id IS NULL)
    UNION ALL SELECT 'calendar', 'listing_id', 'not_null', (SELECT count(*) FROM c WHERE listing_id IS NULL)
    UNION ALL SELECT 'calendar', 'date', 'not_null', (SELECT count(*) FROM c WHERE date IS NULL)
    UNION ALL SELECT 'calendar', 'listing_id,date', 'unique', (SELECT count(*) FROM (SELECT listing_id, date FROM c WHERE listing_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
    UNION ALL SELECT 'generated_reviews', 'listing_id', 'not_null', (SELECT count(*) FROM r WHERE listing_id IS NULL)
    UNION ALL SELECT 'generated_reviews', 'review_score', 'not_null', (SELECT count(*) FROM r WHERE review_score IS NULL)
    UNION ALL SELECT 'generated_reviews', 'review_date', 'not_null', (SELECT count(*) FROM r WHERE review_date IS NULL)
    UNION ALL SELECT 'generated_reviews', 'review_score', 'accepted_values', (SELECT count(*) FROM r WHERE review_score NOT IN (1, 2, 3, 4, 5))
    UNION ALL SELECT 'amenities_changelog', 'listing_id', 'not_null', (SELECT count(*) FROM a WHERE listing_id IS NULL)
    UNION ALL SELECT 'amenities_changelog', 'change_at', 'not_null', (SELECT count(*) FROM a WHERE change_at IS NULL)
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
