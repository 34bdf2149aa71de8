-- uses: scored_ratings
WITH RECURSIVE steps(step, user_id, movie_id, rating, c, movie_offset, user_offset) AS (
    SELECT 0, user_id, movie_id, rating, avg(rating) OVER (), 0e0, 0e0 FROM scored_ratings
    UNION ALL
    SELECT *, sum(rating - c - movie_offset) OVER rater / (15 + count(*) OVER rater)
    FROM (SELECT step + 1, user_id, movie_id, rating, c,
                 sum(rating - c - user_offset) OVER movie / (10 + count(*) OVER movie) AS movie_offset
          FROM steps WHERE step < 10
          WINDOW movie AS (PARTITION BY movie_id))
    WINDOW rater AS (PARTITION BY user_id)
)
SELECT movie_id, count(*) AS score_count, avg(rating) AS avg_rating,
       max(c + movie_offset) AS adjusted_rating
FROM steps
WHERE step = 10
GROUP BY movie_id
