SELECT review_score, count(*) AS row_count FROM generated_reviews
WHERE review_score IS NOT NULL AND review_score NOT IN (1, 2, 3, 4, 5) GROUP BY review_score
