-- uses: title_figures, printable_figures
WITH by_title AS (
    SELECT 'top_rated' AS report, row_number() OVER (ORDER BY avg_rating, title NULLS FIRST) AS place,
           title, avg_rating, review_count
    FROM title_figures
    WHERE review_count > 10 AND avg_rating > 4
    UNION ALL
    SELECT 'popularity', row_number() OVER (ORDER BY review_count, title NULLS FIRST),
           title, NULL, review_count
    FROM title_figures
), printed AS (
    SELECT * REPLACE (coalesce(replace(title, chr(9), ' '), 'NULL') AS title) FROM by_title
)
SELECT *, (SELECT count(*) FROM printable_figures f
           WHERE f.title = printed.title
             AND (report = 'popularity' OR f.review_count > 10 AND f.avg_rating > 4)) AS id_lines
FROM printed
