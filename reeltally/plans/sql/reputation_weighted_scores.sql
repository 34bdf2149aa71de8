-- uses: scored_ratings
WITH RECURSIVE steps(step, user_id, movie_id, vote, score) AS (
    SELECT 0, user_id, movie_id, avg(rating), avg(avg(rating)) OVER (PARTITION BY movie_id)
    FROM scored_ratings GROUP BY user_id, movie_id
    UNION ALL
    SELECT step + 1, user_id, movie_id, vote, sum(vote * weight) OVER movie / sum(weight) OVER movie
    FROM (SELECT *, 1 / (0.25 + avg((vote - score) ** 2) OVER (PARTITION BY user_id)) AS weight
          FROM steps WHERE step < 5)
    WINDOW movie AS (PARTITION BY movie_id)
)
SELECT movie_id, count(*) AS vote_count, avg(vote) AS avg_vote, max(score) AS weighted_rating
FROM steps
WHERE step = 5
GROUP BY movie_id
