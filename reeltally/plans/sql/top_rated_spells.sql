-- uses: dated_ratings
WITH states AS (
    SELECT DISTINCT movie_id, rated_at, count(*) OVER so_far AS n, avg(rating) OVER so_far AS mean,
           coalesce(n > 10 AND mean > 4, false) AS top
    FROM dated_ratings
    WHERE movie_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY movie_id ORDER BY rated_at)
), turns AS (
    SELECT * FROM states
    QUALIFY top <> lag(top, 1, false) OVER (PARTITION BY movie_id ORDER BY rated_at)
)
SELECT movie_id, rated_at AS entered_at,
       lead(rated_at) OVER (PARTITION BY movie_id ORDER BY rated_at) AS left_at,
       n AS entry_count, mean AS entry_avg
FROM turns
QUALIFY top
