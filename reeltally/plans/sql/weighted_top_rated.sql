-- uses: movie_titles
WITH used AS (
    SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
), weighted AS (
    SELECT movie_id, coalesce(title, '') AS title,
           (sum(rating) + 10 * (SELECT avg(rating) FROM used)) / (count(*) + 10) AS weighted_rating,
           avg(rating) AS avg_rating, count(*) AS score_count
    FROM used LEFT JOIN movie_titles t USING (movie_id)
    GROUP BY movie_id, t.title
)
SELECT movie_id, row_number() OVER (ORDER BY weighted_rating, title, movie_id) AS place,
       title, weighted_rating, avg_rating, score_count
FROM weighted
WHERE weighted_rating > 4
