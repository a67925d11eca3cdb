SELECT listing_id,
       count(*) AS total_reviews,
       avg(review_score) AS avg_review_score,
       min(CAST(NULLIF(review_date, '') AS DATE)) AS first_review_date,
       max(CAST(NULLIF(review_date, '') AS DATE)) AS last_review_date
FROM (SELECT DISTINCT * FROM generated_reviews)
GROUP BY listing_id
