-- uses: title_figures
SELECT title, review_count FROM title_figures
