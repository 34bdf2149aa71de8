-- uses: judged_rating_lines
SELECT file_name, integers[1] AS user_id, integers[2] AS movie_id, scores[3] AS rating,
       integers[4] AS rated_at, NULL AS problem, NULL AS bad_line
FROM judged_rating_lines WHERE verdict = 'good'
UNION ALL
SELECT file_name, NULL, NULL, NULL, NULL, verdict, line
FROM judged_rating_lines WHERE verdict NOT IN ('good', 'skipped')
