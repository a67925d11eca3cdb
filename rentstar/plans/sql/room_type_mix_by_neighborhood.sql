-- requires: dim_listings
SELECT neighborhood, room_type, count(*) AS listings,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY neighborhood) AS share
FROM dim_listings WHERE neighborhood IS NOT NULL GROUP BY 1, 2
