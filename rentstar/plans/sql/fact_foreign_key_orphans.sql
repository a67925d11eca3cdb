-- requires: dim_listings, dim_hosts, dim_dates, dim_neighborhoods, fct_listings_daily
WITH c AS (
    SELECT 'dim_listings' AS child_table, 'host_key' AS child_column, 'dim_hosts' AS parent_table,
           (SELECT count(*) FROM dim_listings WHERE host_key IS NOT NULL AND host_key NOT IN (SELECT host_key FROM dim_hosts)) AS orphans
    UNION ALL SELECT 'fct_listings_daily', 'listing_key', 'dim_listings',
           (SELECT count(*) FROM fct_listings_daily WHERE listing_key IS NOT NULL AND listing_key NOT IN (SELECT listing_key FROM dim_listings))
    UNION ALL SELECT 'fct_listings_daily', 'date_key', 'dim_dates',
           (SELECT count(*) FROM fct_listings_daily WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_dates))
    UNION ALL SELECT 'fct_listings_daily', 'host_key', 'dim_hosts',
           (SELECT count(*) FROM fct_listings_daily WHERE host_key IS NOT NULL AND host_key NOT IN (SELECT host_key FROM dim_hosts))
    UNION ALL SELECT 'fct_listings_daily', 'neighborhood_key', 'dim_neighborhoods',
           (SELECT count(*) FROM fct_listings_daily WHERE neighborhood_key IS NOT NULL AND neighborhood_key NOT IN (SELECT neighborhood_key FROM dim_neighborhoods))
)
SELECT child_table, child_column, parent_table, CAST(orphans AS BIGINT) AS orphans, orphans = 0 AS passed FROM c
