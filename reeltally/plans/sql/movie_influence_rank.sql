-- uses: links
WITH RECURSIVE steps(step, user_id, movie_id, raters, influence) AS (
    SELECT 0, user_id, movie_id, count(*) OVER (PARTITION BY movie_id), 1e0 FROM links
    UNION ALL
    SELECT step + 1, user_id, movie_id, raters, 0.15 + 0.85 * sum(sent) OVER (PARTITION BY movie_id)
    FROM (SELECT *, sum(influence / raters) OVER rater / count(*) OVER rater AS sent
          FROM steps WHERE step < 10
          WINDOW rater AS (PARTITION BY user_id))
)
SELECT movie_id, raters AS rater_count, max(influence) AS influence
FROM steps
WHERE step = 10
GROUP BY movie_id, raters
