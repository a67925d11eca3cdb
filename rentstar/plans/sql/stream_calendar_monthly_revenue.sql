WITH pairs AS (
    SELECT listing_id, CAST(date AS DATE) AS day,
           bool_or(reservation_id IS NOT NULL) AS reserved,
           max(CASE WHEN reservation_id IS NOT NULL
                    THEN CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(10,2)) END) AS revenue
    FROM (SELECT DISTINCT * FROM calendar) GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS listing_days,
       count(*) FILTER (WHERE reserved) AS reserved_days,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue_usd
FROM pairs GROUP BY 1
