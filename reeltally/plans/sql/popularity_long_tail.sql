-- uses: movie_figures
SELECT review_count, movie_count,
       CAST(sum(movie_count) OVER at_least AS BIGINT) AS movies_at_least,
       sum(movie_count) OVER at_least / sum(movie_count) OVER () AS movie_share,
       sum(reviews) OVER at_least / sum(reviews) OVER () AS review_share
FROM (SELECT review_count, count(*) AS movie_count, sum(review_count) AS reviews
      FROM movie_figures GROUP BY review_count)
WINDOW at_least AS (ORDER BY review_count DESC)
