WITH rows AS (SELECT DISTINCT * FROM listings WHERE host_id IS NOT NULL),
g AS (
    SELECT host_id,
           count(DISTINCT host_name) + max(CASE WHEN host_name IS NULL THEN 1 ELSE 0 END) AS names,
           count(DISTINCT host_location) + max(CASE WHEN host_location IS NULL THEN 1 ELSE 0 END) AS locations,
           count(DISTINCT host_since) + max(CASE WHEN host_since IS NULL THEN 1 ELSE 0 END) AS since_values,
           count(*) AS listings
    FROM rows GROUP BY host_id
)
SELECT host_id, CAST(names AS BIGINT) AS names, CAST(locations AS BIGINT) AS locations,
       CAST(since_values AS BIGINT) AS since_values, listings
FROM g WHERE names > 1 OR locations > 1 OR since_values > 1
