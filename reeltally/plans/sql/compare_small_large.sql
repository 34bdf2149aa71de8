-- uses: loaded_title_figures, title_figures
SELECT title,
       CASE WHEN s.top AND l.top THEN 'both' WHEN s.top THEN 'small' ELSE 'large' END AS top_in,
       coalesce(s.review_count, 0) AS small_count, s.avg_rating AS small_avg,
       coalesce(l.review_count, 0) AS large_count, l.avg_rating AS large_avg
FROM (SELECT *, review_count > 10 AND avg_rating > 4 AS top FROM loaded_title_figures) s
FULL JOIN (SELECT *, review_count > 10 AND avg_rating > 4 AS top FROM title_figures) l USING (title)
WHERE title <> '' AND (s.top OR l.top)
