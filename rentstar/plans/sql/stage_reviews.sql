SELECT id AS review_id, listing_id, review_score, CAST(NULLIF(review_date, '') AS DATE) AS review_date
FROM generated_reviews
