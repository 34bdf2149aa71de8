-- uses: printable_figures
SELECT 'top_rated' AS report, row_number() OVER (ORDER BY avg_rating, title, review_count) AS place,
       title, avg_rating, review_count
FROM printable_figures
WHERE review_count > 10 AND avg_rating > 4
UNION ALL
SELECT 'popularity', row_number() OVER (ORDER BY review_count, title), title, NULL, review_count
FROM printable_figures
