SELECT movie_id, count(*) AS review_count, count(rating) AS score_count,
       sum(rating) AS rating_sum, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS rater_count, count(*) > 10 AS enough_reviews,
       coalesce(avg(rating) > 4, false) AS high_average
FROM ratings
WHERE movie_id IS NOT NULL
GROUP BY movie_id
