-- uses: loaded_reviews
SELECT user_id, movie_id, rating, rated_at FROM loaded_reviews
