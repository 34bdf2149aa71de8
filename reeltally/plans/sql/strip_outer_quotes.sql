SELECT file_name, line_no,
       CASE WHEN contains(line, ',')
            THEN regexp_replace(regexp_replace(line, '^[^,]*,"?', ''), '"$', '') END AS label
FROM movie_lines
