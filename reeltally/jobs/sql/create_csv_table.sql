SELECT movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres FROM movies
