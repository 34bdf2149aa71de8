-- The figures of each title, over every pair of a rating and a catalog row.
SELECT title, avg(rating) AS avg_rating, count(*) AS review_count
FROM ratings JOIN movies USING (movie_id)
GROUP BY title
