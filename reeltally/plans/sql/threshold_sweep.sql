-- uses: movie_figures
WITH grid AS (
    SELECT count_above, CAST(unnest([3.0, 3.5, 4.0, 4.25, 4.5]) AS DOUBLE) AS average_above
    FROM (SELECT unnest([0, 5, 10, 25, 50, 100, 1000]) AS count_above)
)
SELECT count_above, average_above, count(movie_id) AS movie_count,
       CAST(coalesce(sum(f.review_count), 0) AS BIGINT) AS review_count
FROM grid LEFT JOIN movie_figures f ON f.review_count > count_above AND avg_rating > average_above
GROUP BY count_above, average_above
