-- requires: listings_known, modal_night_limits, listing_review_metrics
SELECT
    md5(CAST(l.id AS VARCHAR)) AS listing_key,
    l.id AS listing_id,
    md5(CAST(l.host_id AS VARCHAR)) AS host_key,
    l.name AS listing_name,
    l.property_type, l.room_type, l.neighborhood, l.accommodates, l.bedrooms, l.beds,
    l.bathrooms_text,
    m.minimum_nights, m.maximum_nights,
    coalesce(r.avg_review_score, CAST(NULLIF(l.review_scores_rating, '') AS DOUBLE)) AS avg_review_score,
    coalesce(r.total_reviews, l.number_of_reviews, 0) AS total_reviews,
    r.first_review_date, r.last_review_date,
    l.host_id,
    CAST(current_timestamp AS TIMESTAMP) AS updated_at
FROM listings_known l
LEFT JOIN modal_night_limits m ON m.listing_id = l.id
LEFT JOIN listing_review_metrics r ON r.listing_id = l.id
