-- uses: movie_figures
SELECT movie_id, review_count FROM movie_figures
