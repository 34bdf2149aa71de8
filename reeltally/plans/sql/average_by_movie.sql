-- uses: movie_figures
SELECT movie_id, rating_sum, avg_rating, review_count FROM movie_figures
