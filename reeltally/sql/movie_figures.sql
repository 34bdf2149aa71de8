-- The figures of each rated movie id.
SELECT movie_id, count(*) AS review_count, sum(rating) AS rating_sum, avg(rating) AS avg_rating
FROM ratings
WHERE movie_id IS NOT NULL
GROUP BY movie_id
