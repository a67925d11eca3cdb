-- requires: dim_listings, stage_listings
WITH valued AS (
  SELECT DISTINCT d.neighborhood, d.listing_id, s.price_usd, d.avg_review_score, d.accommodates
  FROM dim_listings d JOIN stage_listings s USING (listing_id)
  WHERE d.neighborhood IS NOT NULL AND s.price_usd IS NOT NULL AND d.avg_review_score IS NOT NULL AND d.accommodates IS NOT NULL
)
SELECT * FROM valued v
WHERE NOT EXISTS (
  SELECT 1 FROM valued o
  WHERE o.neighborhood = v.neighborhood AND o.price_usd <= v.price_usd
    AND o.avg_review_score >= v.avg_review_score AND o.accommodates >= v.accommodates
    AND (o.price_usd < v.price_usd OR o.avg_review_score > v.avg_review_score OR o.accommodates > v.accommodates)
)
