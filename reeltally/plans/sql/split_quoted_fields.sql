-- uses: csv_lines
SELECT file_name, line_no, CAST(len(fields) AS INTEGER) AS field_count,
       fields[1] AS movie_id, fields[2] AS title, fields[3] AS genres
FROM csv_lines
WHERE archive = 'movies'
