-- requires: dim_listings
WITH c AS (
    SELECT d.neighborhood, r.review_score, count(*) AS reviews
    FROM (SELECT DISTINCT * FROM generated_reviews) r JOIN dim_listings d USING (listing_id)
    WHERE r.review_score IS NOT NULL AND d.neighborhood IS NOT NULL
    GROUP BY 1, 2
)
SELECT neighborhood, review_score, reviews,
       CAST(reviews AS DOUBLE) / sum(reviews) OVER (PARTITION BY neighborhood) AS share
FROM c
