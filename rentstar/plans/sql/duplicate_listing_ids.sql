SELECT id AS listing_id, count(*) AS row_count,
       count(DISTINCT (name, host_id, host_name, host_since, host_location, host_verifications, neighborhood,
                       property_type, room_type, accommodates, bathrooms_text, bedrooms, beds, amenities, price,
                       number_of_reviews, first_review, last_review, review_scores_rating)) AS distinct_versions
FROM listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
