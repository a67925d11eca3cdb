-- requires: dim_dates, dim_hosts, dim_neighborhoods, dim_listings, fct_listings_daily, mart_monthly_revenue, mart_max_stay
SELECT 'dim_dates' AS table_name, (SELECT count(*) FROM dim_dates) AS row_count
UNION ALL SELECT 'dim_hosts', (SELECT count(*) FROM dim_hosts)
UNION ALL SELECT 'dim_neighborhoods', (SELECT count(*) FROM dim_neighborhoods)
UNION ALL SELECT 'dim_listings', (SELECT count(*) FROM dim_listings)
UNION ALL SELECT 'fct_listings_daily', (SELECT count(*) FROM fct_listings_daily)
UNION ALL SELECT 'mart_monthly_revenue', (SELECT count(*) FROM mart_monthly_revenue)
UNION ALL SELECT 'mart_max_stay', (SELECT count(*) FROM mart_max_stay)
