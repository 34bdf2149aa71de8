-- uses: title_figures
SELECT title, avg_rating, review_count FROM title_figures
