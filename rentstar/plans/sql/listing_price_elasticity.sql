-- requires: fct_listings_daily, dim_listings
WITH days AS (
    SELECT listing_id, price_usd AS price, lag(price_usd) OVER w AS before,
           CAST(has_reservation AS INTEGER) AS taken, lag(CAST(has_reservation AS INTEGER)) OVER w AS taken_before
    FROM fct_listings_daily WINDOW w AS (PARTITION BY listing_id ORDER BY date)
), changes AS (
    SELECT d.neighborhood, ln(CAST(price AS DOUBLE) / CAST(before AS DOUBLE)) AS x, taken - taken_before AS y, taken + taken_before AS days_taken
    FROM days JOIN dim_listings d USING (listing_id)
    WHERE price > 0 AND before > 0 AND price <> before AND d.neighborhood IS NOT NULL
), fitted AS (
    SELECT neighborhood, count(*) AS price_changes, sum(days_taken) / (2 * count(*)) AS occupancy, sum(x * y) / sum(x * x) AS occupancy_response
    FROM changes GROUP BY neighborhood
)
SELECT *, occupancy_response / NULLIF(occupancy, 0) AS elasticity FROM fitted
