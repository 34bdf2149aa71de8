-- uses: legacy_names, plain_numbers
WITH figures AS (
    SELECT movie_id, count(rating) AS n, avg(rating) AS avg_rating FROM plain_numbers
    WHERE first_piece <> 'userId' AND movie_id IS NOT NULL GROUP BY movie_id
)
SELECT row_number() OVER (ORDER BY avg_rating, sort_key NULLS FIRST) AS place,
       coalesce(name, '') AS label, avg_rating, max(n) AS review_count
FROM figures LEFT JOIN (FROM legacy_names WHERE kind = 'label') USING (movie_id)
WHERE n > 10 AND avg_rating > 4
GROUP BY avg_rating, name, sort_key
