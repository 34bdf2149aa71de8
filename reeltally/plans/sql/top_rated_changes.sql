-- uses: feed_reviews, movie_titles
WITH reviews AS (
    SELECT movie_id, rating, delivery_no FROM feed_reviews
    UNION ALL SELECT movie_id, rating, NULL FROM ratings
), states AS (
    SELECT DISTINCT movie_id, delivery_no, count(*) OVER so_far AS review_count,
           avg(rating) OVER so_far AS avg_rating,
           coalesce(review_count > 10 AND avg_rating > 4, false) AS top
    FROM reviews
    WINDOW so_far AS (PARTITION BY movie_id ORDER BY delivery_no NULLS FIRST)
)
SELECT movie_id, delivery_no, CASE WHEN top THEN 'entered' ELSE 'left' END AS movement,
       coalesce(title, '') AS title, review_count, avg_rating
FROM states LEFT JOIN movie_titles USING (movie_id)
QUALIFY top <> lag(top, 1, false) OVER (PARTITION BY movie_id ORDER BY delivery_no NULLS FIRST)
    AND delivery_no IS NOT NULL
