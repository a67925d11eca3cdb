-- requires: q1_amenity_revenue_share, q2_neighborhood_price_change, q3a_longest_stay, q3b_longest_stay_with_lockbox_and_first_aid
SELECT 'q1' AS question, CAST(month AS VARCHAR) || ' ' || CAST(has_air_conditioning AS VARCHAR) AS subject,
       CAST(revenue_percentage AS DECIMAL(20,6)) AS value FROM q1_amenity_revenue_share
UNION ALL SELECT 'q2', neighborhood, avg_price_increase FROM q2_neighborhood_price_change
UNION ALL SELECT 'q3a', CAST(listing_id AS VARCHAR), max_possible_stay_days FROM q3a_longest_stay
UNION ALL SELECT 'q3b', CAST(listing_id AS VARCHAR), max_possible_stay_days FROM q3b_longest_stay_with_lockbox_and_first_aid
