-- Who rated what.
SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
