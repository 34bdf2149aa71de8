WITH history AS (
    SELECT *, false AS added FROM ratings
    UNION ALL
    SELECT *, true
    FROM (SELECT user_id, movie_id, rating, rated_at FROM rating_feed WHERE NOT withdrawn
          EXCEPT FROM ratings)
)
SELECT CASE WHEN rated_at > 0 AND rated_at < 4000000000
            THEN strftime(make_timestamp(rated_at * 1000000), '%Y-%m')
            ELSE 'unknown' END AS rated_month,
       count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after, count(DISTINCT movie_id) AS movie_count
FROM history
GROUP BY rated_month
