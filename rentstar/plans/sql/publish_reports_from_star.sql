-- requires: occupancy_by_neighborhood_month, adr_revpar_by_month, revenue_by_room_type_month, neighborhood_revenue_rank_by_month, amenity_adoption_by_month, amenity_flag_transitions, revenue_around_amenity_change, host_portfolio_summary, host_share_of_neighborhood_revenue, top_hosts_by_revenue, top_listings_by_revenue_per_neighborhood, listing_lifetime_summary, listings_without_recent_reviews, room_type_mix_by_neighborhood, unreserved_runs, daily_price_changes, price_change_year_over_year, weekend_price_premium_by_neighborhood, listing_price_elasticity, fct_listings_daily
SELECT 'occupancy_by_neighborhood_month' AS report, count(*) AS row_count, CAST(sum(revenue_usd) AS DECIMAL(20, 2)) AS revenue_usd FROM occupancy_by_neighborhood_month
UNION ALL SELECT 'adr_revpar_by_month' AS report, count(*) AS row_count, CAST(sum(revenue_usd) AS DECIMAL(20, 2)) AS revenue_usd FROM adr_revpar_by_month
UNION ALL SELECT 'revenue_by_room_type_month' AS report, count(*) AS row_count, CAST(sum(revenue_usd) AS DECIMAL(20, 2)) AS revenue_usd FROM revenue_by_room_type_month
UNION ALL SELECT 'neighborhood_revenue_rank_by_month' AS report, count(*) AS row_count, CAST(sum(revenue_usd) AS DECIMAL(20, 2)) AS revenue_usd FROM neighborhood_revenue_rank_by_month
UNION ALL SELECT 'amenity_adoption_by_month' AS report, count(*) AS row_count, CAST(NULL AS DECIMAL(20, 2)) AS revenue_usd FROM amenity_adoption_by_month
UNION ALL SELECT 'amenity_flag_transitions' AS report, count(*) AS row_count, CAST(NULL AS DECIMAL(20, 2)) AS revenue_usd FROM amenity_flag_transitions
UNION ALL SELECT 'revenue_around_amenity_change' AS report, count(*) AS row_count, CAST(NULL AS DECIMAL(20, 2)) AS revenue_usd FROM revenue_around_amenity_change
UNION ALL SELECT 'host_portfolio_summary' AS report, count(*) AS row_count, CAST(sum(revenue_usd) AS DECIMAL(20, 2)) AS revenue_usd FROM host_portfolio_summary
UNION ALL SELECT 'host_share_of_neighborhood_revenue' AS report, count(*) AS row_count, CAST(sum(revenue_usd) AS DECIMAL(20, 2)) AS revenue_usd FROM host_share_of_neighborhood_revenue
UNION ALL SELECT 'top_hosts_by_revenue' AS report, count(*) AS row_count, CAST(sum(revenue_usd) AS DECIMAL(20, 2)) AS revenue_usd FROM top_hosts_by_revenue
UNION ALL SELECT 'top_listings_by_revenue_per_neighborhood' AS report, count(*) AS row_count, CAST(sum(revenue_usd) AS DECIMAL(20, 2)) AS revenue_usd FROM top_listings_by_revenue_per_neighborhood
UNION ALL SELECT 'listing_lifetime_summary' AS report, count(*) AS row_count, CAST(sum(revenue_usd) AS DECIMAL(20, 2)) AS revenue_usd FROM listing_lifetime_summary
UNION ALL SELECT 'listings_without_recent_reviews' AS report, count(*) AS row_count, CAST(NULL AS DECIMAL(20, 2)) AS revenue_usd FROM listings_without_recent_reviews
UNION ALL SELECT 'room_type_mix_by_neighborhood' AS report, count(*) AS row_count, CAST(NULL AS DECIMAL(20, 2)) AS revenue_usd FROM room_type_mix_by_neighborhood
UNION ALL SELECT 'unreserved_runs' AS report, count(*) AS row_count, CAST(NULL AS DECIMAL(20, 2)) AS revenue_usd FROM unreserved_runs
UNION ALL SELECT 'daily_price_changes' AS report, count(*) AS row_count, CAST(NULL AS DECIMAL(20, 2)) AS revenue_usd FROM daily_price_changes
UNION ALL SELECT 'price_change_year_over_year' AS report, count(*) AS row_count, CAST(NULL AS DECIMAL(20, 2)) AS revenue_usd FROM price_change_year_over_year
UNION ALL SELECT 'weekend_price_premium_by_neighborhood' AS report, count(*) AS row_count, CAST(NULL AS DECIMAL(20, 2)) AS revenue_usd FROM weekend_price_premium_by_neighborhood
UNION ALL SELECT 'listing_price_elasticity' AS report, count(*) AS row_count, CAST(NULL AS DECIMAL(20, 2)) AS revenue_usd FROM listing_price_elasticity
UNION ALL SELECT 'monthly_revenue_share_by_each_amenity', count(DISTINCT (has_air_conditioning, date_trunc('month', date))) + count(DISTINCT (has_lockbox, date_trunc('month', date))) + count(DISTINCT (has_keypad, date_trunc('month', date))) + count(DISTINCT (has_first_aid_kit, date_trunc('month', date))) + count(DISTINCT (has_wifi, date_trunc('month', date))) + count(DISTINCT (has_heating, date_trunc('month', date))) + count(DISTINCT (has_kitchen, date_trunc('month', date))), NULL
FROM fct_listings_daily
