WITH requests AS (
    SELECT user_id, true AS erased
    FROM rating_feed
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, feed_id DESC) = 1
        AND withdrawn
), reviews AS (
    SELECT user_id, movie_id, rating FROM ratings
    UNION ALL
    SELECT user_id, movie_id, rating FROM rating_feed WHERE NOT withdrawn
)
SELECT movie_id, count(erased) AS erased_reviews, count(*) - count(erased) AS review_count,
       avg(rating) FILTER (erased IS NULL) AS avg_rating,
       coalesce(count(*) > 10 AND avg(rating) > 4, false) AS was_top_rated,
       coalesce(review_count > 10 AND avg_rating > 4, false) AS top_rated
FROM reviews LEFT JOIN requests USING (user_id)
WHERE movie_id IS NOT NULL
GROUP BY movie_id
