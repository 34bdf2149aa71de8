-- uses: dated_ratings
WITH steps AS (
    SELECT movie_id,
           lead(movie_id) OVER (PARTITION BY user_id ORDER BY min(rated_at), movie_id) AS next_id
    FROM dated_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY user_id, movie_id
), pairs AS (
    SELECT movie_id, next_id, count(*) AS n FROM steps WHERE next_id IS NOT NULL GROUP BY ALL
)
SELECT p.movie_id, p.next_id, p.n AS user_count, coalesce(back.n, 0) AS reverse_count,
       p.n / sum(p.n) OVER (PARTITION BY p.movie_id) AS share,
       share / (sum(p.n) OVER (PARTITION BY p.next_id) / sum(p.n) OVER ()) AS lift
FROM pairs p LEFT JOIN pairs back ON back.movie_id = p.next_id AND back.next_id = p.movie_id
QUALIFY user_count >= 3
