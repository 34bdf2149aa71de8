-- uses: movie_figures
SELECT title, movie_id, count(*) OVER same_title AS id_count,
       coalesce(f.review_count, 0) AS review_count, avg_rating,
       CAST(sum(coalesce(f.review_count, 0)) OVER same_title AS BIGINT) AS title_reviews
FROM (SELECT DISTINCT title, movie_id FROM movies WHERE title IS NOT NULL AND movie_id IS NOT NULL)
LEFT JOIN movie_figures f USING (movie_id)
WINDOW same_title AS (PARTITION BY title)
QUALIFY id_count > 1
