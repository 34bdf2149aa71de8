-- The greatest printable title that the movie files give each id.
-- uses: csv_lines
SELECT integers[1] AS movie_id, max(fields[2]) AS title
FROM csv_lines
WHERE archive = 'movies' AND NOT contains(fields[2], chr(9))
GROUP BY ALL
