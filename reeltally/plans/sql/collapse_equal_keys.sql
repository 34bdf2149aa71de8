-- uses: titled_figures
SELECT title, avg_rating, max(review_count) AS review_count
FROM titled_figures
GROUP BY title, avg_rating
