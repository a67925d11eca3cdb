-- requires: fct_listings_daily, dim_listings
WITH g AS (
    SELECT d.neighborhood, d.host_id, CAST(sum(f.revenue_usd) AS DECIMAL(20,2)) AS revenue_usd
    FROM fct_listings_daily f JOIN dim_listings d USING (listing_id)
    WHERE d.neighborhood IS NOT NULL AND d.host_id IS NOT NULL
    GROUP BY 1, 2
), t AS (SELECT neighborhood, CAST(sum(revenue_usd) AS DECIMAL(20,2)) AS total FROM g GROUP BY 1)
SELECT g.neighborhood, g.host_id, g.revenue_usd, t.total AS neighborhood_revenue_usd,
       CAST(round(CAST(g.revenue_usd AS DECIMAL(38,10)) * 100 / NULLIF(t.total, 0), 1) AS DECIMAL(10,1)) AS revenue_percentage
FROM g JOIN t USING (neighborhood)
