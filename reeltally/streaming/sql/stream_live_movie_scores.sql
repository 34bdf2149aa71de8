WITH standing AS (
    SELECT * FROM rating_feed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at > 0 AND rated_at < 4000000000
      AND (withdrawn OR rating BETWEEN 0.5 AND 5)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, feed_id DESC) = 1
)
SELECT movie_id, count(*) FILTER (NOT withdrawn) AS vote_count,
       avg(rating) FILTER (NOT withdrawn) AS avg_rating,
       count(*) FILTER (withdrawn) AS withdrawn_count
FROM standing
GROUP BY movie_id
