-- requires: mart_monthly_revenue
SELECT month, has_air_conditioning, total_revenue_usd, month_total_revenue_usd,
       revenue_percentage, total_days, reserved_days
FROM mart_monthly_revenue ORDER BY month, has_air_conditioning
