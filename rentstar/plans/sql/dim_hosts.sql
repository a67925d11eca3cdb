SELECT md5(CAST(host_id AS VARCHAR)) AS host_key, host_id, host_name, host_location,
       CAST(NULLIF(host_since, '') AS DATE) AS host_since_date,
       CAST(current_timestamp AS TIMESTAMP) AS updated_at
FROM (SELECT DISTINCT * FROM listings WHERE host_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY host_id
    ORDER BY CAST(NULLIF(host_since, '') AS DATE) DESC NULLS LAST, id DESC NULLS LAST,
             host_name ASC NULLS LAST, host_location ASC NULLS LAST) = 1
