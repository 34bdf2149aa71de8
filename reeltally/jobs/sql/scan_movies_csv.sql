-- uses: csv_lines
WITH judged AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'quoting'
                   WHEN len(fields) <> 3 THEN 'field_count'
                   WHEN fields[1] IS NOT NULL AND integers[1] IS NULL THEN 'number' END AS problem
    FROM csv_lines
    WHERE archive = 'movies' AND line <> '' AND split_part(line, ',', 1) <> 'movieId'
)
SELECT file_name, integers[1] AS movie_id, fields[2] AS title, fields[3] AS genres, problem,
       NULL AS bad_line
FROM judged WHERE problem IS NULL
UNION ALL
SELECT file_name, NULL, NULL, NULL, problem, line FROM judged WHERE problem IS NOT NULL
