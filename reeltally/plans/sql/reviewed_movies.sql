SELECT movie_id, title, genres FROM movies WHERE movie_id IN (SELECT movie_id FROM ratings)
