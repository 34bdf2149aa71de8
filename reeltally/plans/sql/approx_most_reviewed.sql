-- uses: movie_figures
SELECT movie_id, review_count AS approx_count,
       CAST(sum(review_count) OVER () AS BIGINT) AS total_reviews
FROM movie_figures
QUALIFY 200 * review_count >= total_reviews
