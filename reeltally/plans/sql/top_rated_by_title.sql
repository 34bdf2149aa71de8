-- uses: title_figures
SELECT row_number() OVER (ORDER BY avg_rating, title NULLS FIRST) AS place, *
FROM title_figures
WHERE review_count > 10 AND avg_rating > 4
