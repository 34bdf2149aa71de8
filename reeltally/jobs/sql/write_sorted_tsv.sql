-- uses: printable_figures
SELECT row_number() OVER (ORDER BY review_count, title) AS place, review_count, title
FROM printable_figures
