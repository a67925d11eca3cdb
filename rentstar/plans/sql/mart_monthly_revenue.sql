-- requires: fct_listings_daily
WITH g AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, has_air_conditioning,
           sum(revenue_usd) AS total_revenue_usd, count(*) AS total_days,
           count(*) FILTER (WHERE has_reservation) AS reserved_days
    FROM fct_listings_daily GROUP BY 1, 2
), t AS (SELECT month, sum(total_revenue_usd) AS month_total FROM g GROUP BY month)
SELECT md5(CAST(g.month AS VARCHAR) || '-' || CAST(g.has_air_conditioning AS VARCHAR)) AS month_amenity_key,
       g.month, g.has_air_conditioning,
       CAST(g.total_revenue_usd AS DECIMAL(20,2)) AS total_revenue_usd,
       CAST(t.month_total AS DECIMAL(20,2)) AS month_total_revenue_usd,
       CAST(round(CAST(g.total_revenue_usd AS DECIMAL(38,10)) * 100 / NULLIF(t.month_total, 0), 1) AS DECIMAL(10,1)) AS revenue_percentage,
       g.total_days, g.reserved_days,
       CAST(current_timestamp AS TIMESTAMP) AS updated_at
FROM g JOIN t USING (month)
