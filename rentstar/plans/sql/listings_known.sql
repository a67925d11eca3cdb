-- Listings with a non-null id, whole-row repeats once.
SELECT DISTINCT * FROM listings WHERE id IS NOT NULL
