-- Each rating line as 'skipped', 'good', or with the first thing that is wrong with it.
-- uses: csv_lines
SELECT *,
       CASE WHEN line = '' OR split_part(line, ',', 1) = 'userId' THEN 'skipped'
            WHEN fields IS NULL THEN 'quoting'
            WHEN len(fields) <> 4 THEN 'field_count'
            WHEN list_count(fields) > list_count([integers[1], integers[2], scores[3], integers[4]])
                THEN 'number'
            ELSE 'good' END AS verdict
FROM csv_lines
WHERE archive = 'ratings'
