-- requires: unreserved_runs, dim_listings
SELECT r.listing_id,
       max(CASE WHEN r.run_days < d.minimum_nights THEN 0
                WHEN r.run_days <= d.maximum_nights THEN r.run_days
                ELSE d.maximum_nights END) AS max_possible_stay_days,
       CAST(current_timestamp AS TIMESTAMP) AS updated_at
FROM unreserved_runs r JOIN dim_listings d ON d.listing_id = r.listing_id
WHERE d.minimum_nights IS NOT NULL AND d.maximum_nights IS NOT NULL
GROUP BY r.listing_id
HAVING max(CASE WHEN r.run_days < d.minimum_nights THEN 0
                WHEN r.run_days <= d.maximum_nights THEN r.run_days
                ELSE d.maximum_nights END) > 0
