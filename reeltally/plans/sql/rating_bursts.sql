-- uses: dated_ratings
WITH used AS (
    SELECT *, user_id IS NOT NULL AND rated_day = min(rated_day) OVER (PARTITION BY user_id) AS is_new
    FROM dated_ratings WHERE movie_id IS NOT NULL
), days AS (
    SELECT movie_id, rated_day, count(*) AS n, avg(rating) AS mean, count(*) FILTER (is_new) AS fresh
    FROM used GROUP BY movie_id, rated_day HAVING count(*) > 10
)
SELECT d.movie_id, d.rated_day, n AS review_count, count(p.movie_id) AS prior_count,
       mean AS avg_rating, avg(p.rating) AS prior_avg, fresh AS newcomer_count
FROM days d
LEFT JOIN used p ON p.movie_id = d.movie_id AND d.rated_day - p.rated_day BETWEEN 1 AND 28
GROUP BY d.movie_id, d.rated_day, n, mean, fresh
HAVING 28 * n > 5 * count(p.movie_id)
