SELECT user_id, movie_id, title, rating, rated_at FROM ratings JOIN movies USING (movie_id)
