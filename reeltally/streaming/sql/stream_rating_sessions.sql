WITH pauses AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
    FROM rating_feed
    WHERE NOT withdrawn AND user_id IS NOT NULL
      AND rated_at BETWEEN received_at - 259200 AND received_at + 3600
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM pauses
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS review_count,
       avg(rating) AS avg_rating
FROM numbered
GROUP BY user_id, sitting
