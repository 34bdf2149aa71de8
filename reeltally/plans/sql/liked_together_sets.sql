-- uses: likes
WITH shares AS (
    SELECT *, count(DISTINCT user_id) OVER () AS n, count(*) OVER (PARTITION BY movie_id) / n AS share
    FROM likes
), pairs AS (
    SELECT a.user_id, a.n, [a.movie_id, b.movie_id] AS movie_ids, a.share * b.share AS chance
    FROM shares a JOIN shares b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    QUALIFY count(*) OVER (PARTITION BY a.movie_id, b.movie_id) > 10
), triples AS (
    SELECT p.user_id, p.n, list_append(movie_ids, c.movie_id), chance * c.share
    FROM pairs p JOIN shares c ON p.user_id = c.user_id AND movie_ids[2] < c.movie_id
)
SELECT movie_ids, count(*) AS fan_count, count(*) / n AS support, count(*) / n / chance AS lift
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY movie_ids, n, chance
HAVING count(*) > 10 AND 5000 * count(*) >= n
