-- uses: legacy_names, plain_numbers
WITH counts AS (
    SELECT movie_id, count(*) AS n FROM plain_numbers
    WHERE first_piece <> 'userId' AND movie_id IS NOT NULL GROUP BY movie_id
)
SELECT row_number() OVER (ORDER BY n, sort_key NULLS FIRST) AS place, concat(n, chr(9), name) AS line
FROM counts LEFT JOIN (FROM legacy_names WHERE kind = 'title') USING (movie_id)
GROUP BY n, name, sort_key
