SELECT movie_id, rating FROM ratings
