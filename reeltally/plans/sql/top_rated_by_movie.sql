-- uses: titled_figures
SELECT movie_id, row_number() OVER (ORDER BY avg_rating, title, review_count, movie_id) AS place,
       title, avg_rating, review_count
FROM titled_figures
WHERE review_count > 10 AND avg_rating > 4
