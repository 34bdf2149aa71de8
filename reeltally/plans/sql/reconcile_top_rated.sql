-- uses: titled_figures, title_figures
WITH by_movie AS (
    SELECT title, count(*) AS entries, CAST(sum(review_count) AS BIGINT) AS reviews
    FROM titled_figures WHERE review_count > 10 AND avg_rating > 4 GROUP BY title
), by_title AS (
    SELECT title, review_count AS reviews FROM title_figures
    WHERE review_count > 10 AND avg_rating > 4
)
SELECT coalesce(m.title, t.title) AS title,
       CASE WHEN t.reviews IS NULL THEN 'only_by_movie'
            WHEN m.reviews IS NULL THEN 'only_by_title'
            WHEN m.entries > 1 OR m.reviews <> t.reviews THEN 'differs' END AS status,
       coalesce(m.entries, 0) AS movie_count,
       coalesce(m.reviews, 0) AS movie_reviews,
       coalesce(t.reviews, 0) AS title_reviews
FROM by_movie m FULL JOIN by_title t ON m.title IS NOT DISTINCT FROM t.title
WHERE status IS NOT NULL
