-- uses: titled_figures, title_figures
WITH by_movie AS (SELECT title, avg_rating, review_count FROM titled_figures)
SELECT *
FROM (SELECT 'by_movie' AS side, *, count(*) AS surplus
      FROM (FROM by_movie EXCEPT ALL FROM title_figures) GROUP BY ALL
      UNION ALL
      SELECT 'by_title', *, count(*)
      FROM (FROM title_figures EXCEPT ALL FROM by_movie) GROUP BY ALL)
WHERE review_count > 10 AND avg_rating > 4
