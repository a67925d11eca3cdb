-- requires: listing_review_metrics
SELECT listing_id, total_reviews, avg_review_score, first_review_date, last_review_date FROM listing_review_metrics
