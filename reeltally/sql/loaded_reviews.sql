-- The rows that a table makes of the rating files.
-- uses: csv_lines
SELECT integers[1] AS user_id, integers[2] AS movie_id, scores[3] AS rating, integers[4] AS rated_at
FROM csv_lines
WHERE archive = 'ratings' AND line_no > 1 AND line <> '' AND fields IS NOT NULL
