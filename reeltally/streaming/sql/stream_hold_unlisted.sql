-- uses: catalog_periods
SELECT f.feed_id, f.movie_id, f.received_at, later.valid_from AS released_at, later.title
FROM rating_feed f
LEFT JOIN catalog_periods later
  ON later.movie_id = f.movie_id AND later.valid_from BETWEEN f.received_at AND f.received_at + 604800
WHERE f.movie_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM catalog_periods p
    WHERE p.movie_id = f.movie_id
      AND coalesce(p.valid_from <= f.received_at, true) AND coalesce(f.received_at < p.valid_to, true))
QUALIFY row_number() OVER (PARTITION BY f.feed_id ORDER BY later.valid_from) = 1
