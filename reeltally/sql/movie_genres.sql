-- The distinct genres of each listed movie id.
SELECT DISTINCT movie_id, genre
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
WHERE movie_id IS NOT NULL AND genre NOT IN ('', '(no genres listed)')
