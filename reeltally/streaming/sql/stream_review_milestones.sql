-- uses: feed_reviews
SELECT movie_id, row_number() OVER so_far - 1 AS milestone, feed_id, received_at,
       avg(rating) OVER so_far AS avg_rating
FROM feed_reviews
WINDOW so_far AS (PARTITION BY movie_id ORDER BY received_at, feed_id)
QUALIFY regexp_full_match(CAST(milestone AS VARCHAR), '10+')
