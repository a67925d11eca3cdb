SELECT id AS listing_id, host_id, name AS listing_name, host_name, host_location, neighborhood,
       property_type, room_type, bathrooms_text, accommodates, bedrooms, beds,
       CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(10,2)) AS price_usd,
       number_of_reviews,
       CAST(NULLIF(review_scores_rating, '') AS DOUBLE) AS review_scores_rating,
       CAST(NULLIF(host_since, '') AS DATE) AS host_since_date,
       CAST(NULLIF(first_review, '') AS DATE) AS first_review_date,
       CAST(NULLIF(last_review, '') AS DATE) AS last_review_date,
       amenities AS amenities_json,
       host_verifications AS host_verifications_json
FROM listings
