SELECT file_name, line_no, p[1] AS user_id, p[2] AS movie_id, p[3] AS rating,
       CASE WHEN len(p) > 3 THEN array_to_string(p[4:], ',') END AS rated_at
FROM (SELECT *, string_split(line, ',') AS p FROM rating_lines)
