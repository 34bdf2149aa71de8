-- uses: titled_figures
SELECT review_count, title FROM titled_figures ORDER BY review_count, title
