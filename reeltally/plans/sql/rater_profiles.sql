-- uses: movie_genres, scored_ratings
WITH used AS (
    SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_avg,
           CASE WHEN rated_at > 0 AND rated_at < 4000000000 THEN rated_at END AS dated_at
    FROM scored_ratings
), favorites AS (
    SELECT user_id, genre FROM scored_ratings JOIN movie_genres USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT movie_id) DESC, genre) = 1
)
SELECT user_id, count(*) AS score_count, count(DISTINCT movie_id) AS movie_count,
       avg(rating) AS avg_rating, avg(movie_avg) AS crowd_avg,
       min(dated_at) AS first_at, max(dated_at) AS last_at, genre AS top_genre
FROM used LEFT JOIN favorites USING (user_id)
GROUP BY user_id, genre
