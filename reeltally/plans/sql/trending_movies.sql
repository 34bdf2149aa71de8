-- uses: dated_ratings, movie_titles
WITH weeks AS (
    SELECT movie_id, CAST(date_trunc('week', rated_day) AS DATE) AS week_start, count(*) AS n
    FROM dated_ratings WHERE movie_id IS NOT NULL GROUP BY ALL
), rises AS (
    SELECT w.movie_id, w.week_start, w.n AS review_count, coalesce(p.n, 0) AS previous_count
    FROM weeks w LEFT JOIN weeks p ON p.movie_id = w.movie_id AND p.week_start = w.week_start - 7
)
SELECT week_start, CAST(row_number() OVER steepest AS INTEGER) AS place, movie_id,
       coalesce(title, '') AS title, review_count, previous_count
FROM rises LEFT JOIN movie_titles USING (movie_id)
WHERE review_count > previous_count
WINDOW steepest AS (PARTITION BY week_start
                    ORDER BY review_count - previous_count DESC, review_count DESC, movie_id)
QUALIFY place <= 10
