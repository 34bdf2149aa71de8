-- uses: printable_figures
SELECT movie_id, concat(title, chr(9), avg_rating, chr(9), review_count) AS line
FROM printable_figures
