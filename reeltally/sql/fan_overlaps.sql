-- The ordered pairs of movies with at least three fans in common.
-- uses: likes
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans FROM likes)
SELECT a.movie_id, b.movie_id AS other_id, count(*) AS shared_fans,
       count(*) / (a.fans + b.fans - count(*)) AS similarity
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.fans, b.fans
HAVING count(*) >= 3
