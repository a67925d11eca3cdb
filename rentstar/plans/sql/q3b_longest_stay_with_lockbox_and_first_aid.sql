-- requires: mart_max_stay, fct_listings_daily
SELECT listing_id, max_possible_stay_days FROM mart_max_stay
WHERE listing_id IN (SELECT listing_id FROM fct_listings_daily WHERE has_lockbox AND has_first_aid_kit)
ORDER BY max_possible_stay_days DESC
