-- uses: fan_overlaps, likes
WITH neighbors AS (
    SELECT * FROM fan_overlaps
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY shared_fans DESC, other_id) <= 20
), candidates AS (
    SELECT user_id, other_id AS movie_id, CAST(sum(shared_fans) AS BIGINT) AS score,
           first(n.movie_id ORDER BY shared_fans DESC, n.movie_id) AS because_id
    FROM likes l JOIN neighbors n ON n.movie_id = l.movie_id
    GROUP BY user_id, other_id
)
SELECT user_id, CAST(row_number() OVER best_first AS INTEGER) AS place, movie_id, score, because_id
FROM candidates ANTI JOIN ratings USING (user_id, movie_id)
WINDOW best_first AS (PARTITION BY user_id ORDER BY score DESC, movie_id)
QUALIFY place <= 5
