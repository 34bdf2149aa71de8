-- uses: titled_figures
SELECT movie_id, title, avg_rating, review_count FROM titled_figures
