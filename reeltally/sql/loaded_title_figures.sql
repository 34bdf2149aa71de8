-- The figures of each title in those two tables.
-- uses: loaded_movies, loaded_reviews
SELECT title, avg(rating) AS avg_rating, count(*) AS review_count
FROM loaded_reviews JOIN loaded_movies USING (movie_id)
GROUP BY title
