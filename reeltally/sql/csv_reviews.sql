-- The rating lines that name a movie.
-- uses: csv_lines
SELECT integers[2] AS movie_id, scores[3] AS rating
FROM csv_lines
WHERE archive = 'ratings' AND fields[1] IS DISTINCT FROM 'userId' AND integers[2] IS NOT NULL
