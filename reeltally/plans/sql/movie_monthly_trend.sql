-- uses: dated_ratings
SELECT movie_id, month_start, count(*) AS review_count, avg(rating) AS avg_rating,
       CAST(sum(count(*)) OVER so_far AS BIGINT) AS total_count,
       sum(sum(rating)) OVER so_far / sum(count(rating)) OVER so_far AS total_avg,
       rank() OVER (PARTITION BY month_start ORDER BY count(*) DESC) AS month_rank
FROM (SELECT *, CAST(date_trunc('month', rated_day) AS DATE) AS month_start FROM dated_ratings)
WHERE movie_id IS NOT NULL
GROUP BY movie_id, month_start
WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start)
