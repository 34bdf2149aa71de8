-- uses: catalog_periods
SELECT feed_id, received_at, f.movie_id, p.movie_id IS NOT NULL AS listed, title
FROM rating_feed f
LEFT JOIN catalog_periods p
       ON p.movie_id = f.movie_id
      AND coalesce(valid_from <= received_at, true) AND coalesce(received_at < valid_to, true)
WHERE f.movie_id IS NOT NULL
