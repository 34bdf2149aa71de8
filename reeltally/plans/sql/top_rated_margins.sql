-- uses: movie_titles
SELECT movie_id, coalesce(max(title), '') AS title, avg(rating) AS avg_rating,
       count(*) AS review_count,
       stddev_samp(rating) / sqrt(count(rating)) AS standard_error,
       CAST(ceil(sum(rating - 4) / 3.5) AS BIGINT) AS pans_to_drop
FROM ratings LEFT JOIN movie_titles USING (movie_id)
WHERE movie_id IS NOT NULL
GROUP BY movie_id
HAVING count(*) > 10 AND avg(rating) > 4
