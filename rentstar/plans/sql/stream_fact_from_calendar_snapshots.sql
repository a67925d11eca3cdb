-- requires: calendar, fct_listings_daily
SELECT f.* EXCLUDE (updated_at), s.scraped_at, f.updated_at
FROM fct_listings_daily f
JOIN (SELECT listing_id, CAST(date AS DATE) AS date, max(CAST(scraped_at AS TIMESTAMP)) AS scraped_at
      FROM calendar_snapshots GROUP BY ALL) s
  ON s.listing_id = f.listing_id AND s.date = f.date
