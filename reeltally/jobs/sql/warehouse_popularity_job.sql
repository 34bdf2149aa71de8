-- uses: loaded_title_figures
SELECT row_number() OVER (ORDER BY review_count, title NULLS FIRST) AS place, review_count, title
FROM loaded_title_figures
