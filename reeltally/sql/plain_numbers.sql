-- The pieces of each rating line between its first three commas, as numbers.
WITH pieces AS (
    SELECT file_name, line_no, string_split(line, ',') AS p,
           [p[1], p[2], p[3], array_to_string(p[4:], ',')] AS texts,
           [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END
            FOR t IN texts] AS integers
    FROM rating_lines
)
SELECT file_name, line_no, p[1] AS first_piece, integers[1] AS user_id, integers[2] AS movie_id,
       CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+(\.[0-9]+)?')
             AND TRY_CAST(split_part(p[3], '.', 1) AS BIGINT) IS NOT NULL
            THEN TRY_CAST(p[3] AS DOUBLE) END AS rating,
       integers[4] AS rated_at
FROM pieces
