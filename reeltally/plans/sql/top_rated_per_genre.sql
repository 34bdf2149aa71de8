-- uses: movie_genres, titled_figures
SELECT genre, CAST(row_number() OVER best_first AS INTEGER) AS place,
       movie_id, title, avg_rating, review_count
FROM titled_figures JOIN movie_genres USING (movie_id)
WHERE review_count > 10 AND avg_rating > 4
WINDOW best_first AS (PARTITION BY genre ORDER BY avg_rating DESC, review_count DESC, movie_id)
QUALIFY place <= 10
