-- requires: mart_max_stay
SELECT listing_id, max_possible_stay_days FROM mart_max_stay ORDER BY max_possible_stay_days DESC
