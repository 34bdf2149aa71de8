-- uses: judged_rating_lines
SELECT file_name,
       count(*) FILTER (verdict = 'skipped') AS skipped_lines,
       count(*) FILTER (verdict = 'good') AS good_lines,
       count(*) FILTER (verdict NOT IN ('good', 'skipped')) AS bad_lines,
       min(line_no) FILTER (verdict NOT IN ('good', 'skipped')) AS first_bad_line,
       bad_lines = 0 AS accepted,
       CASE WHEN bad_lines = 0 THEN good_lines ELSE 0 END AS loaded_rows
FROM judged_rating_lines
GROUP BY file_name
