-- uses: votes
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common_raters,
       CASE WHEN min(a.rating) = max(a.rating) OR min(b.rating) = max(b.rating) THEN NULL
            WHEN abs(corr(a.rating, b.rating)) <= 1e-9 THEN 0
            ELSE corr(a.rating, b.rating) END AS correlation
FROM votes a JOIN votes b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id
HAVING count(*) > 10
