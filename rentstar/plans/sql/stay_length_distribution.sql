-- requires: reservation_stays
SELECT CAST(date_trunc('month', check_in) AS DATE) AS month, nights, count(*) AS stays,
       CAST(sum(revenue_usd) AS DECIMAL(20,2)) AS revenue_usd
FROM reservation_stays GROUP BY 1, 2
