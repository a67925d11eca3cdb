SELECT md5(neighborhood) AS neighborhood_key, neighborhood,
       count(DISTINCT id) AS total_listings,
       avg(accommodates) AS avg_accommodates,
       CAST(current_timestamp AS TIMESTAMP) AS updated_at
FROM (SELECT DISTINCT * FROM listings WHERE neighborhood IS NOT NULL)
GROUP BY neighborhood
