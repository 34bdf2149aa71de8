WITH pairs AS (
    SELECT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
), checks(check_name, row_count) AS (
    SELECT 'all_rows', count(*) FROM ratings
    UNION ALL SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'null_time', count(*) FROM ratings WHERE rated_at IS NULL
    UNION ALL SELECT 'off_scale', count(*) FROM ratings
              WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    UNION ALL SELECT 'bad_time', count(*) FROM ratings WHERE rated_at <= 0 OR rated_at >= 4000000000
    UNION ALL SELECT 'unlisted_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'repeated_row', count(*)
              FROM (FROM ratings EXCEPT ALL SELECT DISTINCT * FROM ratings)
    UNION ALL SELECT 'repeated_pair', count(*)
              FROM (FROM pairs EXCEPT ALL SELECT DISTINCT * FROM pairs)
)
SELECT *, row_count / nullif((SELECT count(*) FROM ratings), 0) AS share FROM checks
