-- uses: printable_figures
SELECT concat(title, chr(9), avg_rating, chr(9), review_count) AS line
FROM printable_figures
WHERE review_count > 10 AND avg_rating > 4
