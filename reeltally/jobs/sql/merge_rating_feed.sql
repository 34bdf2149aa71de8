WITH changes AS (
    SELECT user_id, movie_id, rating, rated_at, 'feed' AS origin, withdrawn, feed_id FROM rating_feed
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at, 'ratings', false, NULL FROM ratings
)
SELECT user_id, movie_id, rating, rated_at, origin
FROM changes
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at > 0 AND rated_at < 4000000000
  AND (withdrawn OR rating BETWEEN 0.5 AND 5)
WINDOW latest AS (PARTITION BY user_id, movie_id
                  ORDER BY rated_at DESC, origin = 'feed' DESC, feed_id DESC, rating DESC)
QUALIFY row_number() OVER latest = 1 AND NOT withdrawn
