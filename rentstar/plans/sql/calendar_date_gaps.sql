SELECT listing_id, min(CAST(date AS DATE)) AS first_date, max(CAST(date AS DATE)) AS last_date,
       count(DISTINCT CAST(date AS DATE)) AS days_present,
       CAST(date_diff('day', min(CAST(date AS DATE)), max(CAST(date AS DATE))) + 1 - count(DISTINCT CAST(date AS DATE)) AS BIGINT) AS days_missing
FROM calendar GROUP BY listing_id
