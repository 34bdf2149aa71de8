-- uses: loaded_movies, loaded_reviews
WITH cells(table_name, movie_id, complete, title, rating) AS (
    SELECT name, movie_id, movie_id IS NOT NULL AND coalesce(title, '') <> '', title, NULL
    FROM (SELECT 'movies' AS name, movie_id, title FROM loaded_movies
          UNION ALL SELECT 'movies_large', movie_id, title FROM movies)
    UNION ALL
    SELECT name, movie_id, list_count([user_id, movie_id, rating, rated_at]) = 4, NULL, rating
    FROM (SELECT 'reviews' AS name, * FROM loaded_reviews
          UNION ALL SELECT 'reviews_large', * FROM ratings)
)
SELECT table_name, count(complete) AS row_count, count(DISTINCT movie_id) AS movie_count,
       count(*) FILTER (NOT complete) AS incomplete_rows,
       CAST(coalesce(sum(length(title)), 0) AS BIGINT) AS title_chars,
       coalesce(sum(rating), 0) AS rating_sum
FROM (SELECT unnest(['movies', 'reviews', 'movies_large', 'reviews_large']) AS table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
