-- uses: titled_figures, title_figures
WITH by_movie AS (SELECT review_count, title FROM titled_figures),
     by_title AS (SELECT review_count, title FROM title_figures)
SELECT side, review_count, title, count(*) AS surplus
FROM (SELECT 'by_movie' AS side, * FROM (FROM by_movie EXCEPT ALL FROM by_title)
      UNION ALL
      SELECT 'by_title', * FROM (FROM by_title EXCEPT ALL FROM by_movie))
GROUP BY ALL
