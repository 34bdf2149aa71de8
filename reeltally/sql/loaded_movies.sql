-- The rows that a table makes of the movie files.
-- uses: csv_lines
SELECT integers[1] AS movie_id, fields[2] AS title
FROM csv_lines
WHERE archive = 'movies' AND line_no > 1 AND line <> '' AND fields IS NOT NULL
