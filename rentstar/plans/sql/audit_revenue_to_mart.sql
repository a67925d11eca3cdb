-- requires: fct_listings_daily, mart_monthly_revenue
WITH reserved AS (
    SELECT CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month, CAST(date AS DATE) AS day,
           listing_id IN (SELECT id FROM listings WHERE id IS NOT NULL) AS known,
           CASE WHEN reservation_id IS NOT NULL THEN CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(10,2)) END AS usd,
           row_number() OVER (PARTITION BY listing_id, date, available, reservation_id, price, minimum_nights, maximum_nights) AS copy
    FROM calendar
), raw AS (
    SELECT month, sum(usd) AS raw_usd, sum(usd) FILTER (copy > 1) AS repeated,
           sum(usd) FILTER (copy = 1 AND NOT known) AS unknown,
           sum(usd) FILTER (copy = 1 AND known AND NOT day BETWEEN DATE '2021-01-01' AND DATE '2022-12-30') AS outside
    FROM reserved GROUP BY month
), fact AS (SELECT date_trunc('month', date) AS month, sum(revenue_usd) AS usd FROM fct_listings_daily GROUP BY 1),
   mart AS (SELECT month, sum(total_revenue_usd) AS usd FROM mart_monthly_revenue GROUP BY 1)
SELECT raw.month,
       CAST(coalesce(raw_usd, 0) AS DECIMAL(20,2)) AS raw_revenue_usd, CAST(coalesce(repeated, 0) AS DECIMAL(20,2)) AS repeated_usd,
       CAST(coalesce(unknown, 0) AS DECIMAL(20,2)) AS unknown_listing_usd, CAST(coalesce(outside, 0) AS DECIMAL(20,2)) AS outside_period_usd,
       CAST(coalesce(fact.usd, 0) AS DECIMAL(20,2)) AS fact_revenue_usd, CAST(coalesce(mart.usd, 0) AS DECIMAL(20,2)) AS mart_revenue_usd
FROM raw LEFT JOIN fact ON fact.month = raw.month LEFT JOIN mart ON mart.month = raw.month
