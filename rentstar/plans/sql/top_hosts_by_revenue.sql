-- requires: host_portfolio_summary, dim_hosts
SELECT CAST(row_number() OVER (ORDER BY p.revenue_usd DESC, p.host_id) AS INTEGER) AS rank,
       p.host_id, h.host_name, p.listings, p.revenue_usd
FROM host_portfolio_summary p LEFT JOIN dim_hosts h USING (host_id)
ORDER BY rank LIMIT 20
