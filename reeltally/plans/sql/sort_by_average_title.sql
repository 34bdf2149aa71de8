-- uses: titled_figures
SELECT title, avg_rating, review_count FROM titled_figures
ORDER BY avg_rating NULLS FIRST, title, review_count
