-- The lines of both archives. Unless a line is badly quoted, `fields` has its unquoted fields, and
-- `integers` and `scores` have them as numbers; each is null where empty or malformed.
WITH lines AS (
    SELECT 'movies' AS archive, * FROM movie_lines
    UNION ALL
    SELECT 'ratings', * FROM rating_lines
), split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM lines
)
SELECT *,
       [CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN TRY_CAST(f AS BIGINT) END
        FOR f IN fields] AS integers,
       [CASE WHEN regexp_full_match(f, '[+-]?[0-9]+(\.[0-9]+)?')
              AND TRY_CAST(split_part(f, '.', 1) AS BIGINT) IS NOT NULL
             THEN TRY_CAST(f AS DOUBLE) END
        FOR f IN fields] AS scores
FROM split
