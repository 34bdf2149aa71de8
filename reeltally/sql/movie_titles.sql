-- The greatest title of each listed movie id.
SELECT movie_id, max(title) AS title FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id
