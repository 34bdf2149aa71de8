-- uses: legacy_names, plain_numbers, csv_reviews, csv_titles
WITH archived AS (
    SELECT DISTINCT count(*) AS review_count, coalesce(max(name), '') AS title
    FROM plain_numbers LEFT JOIN (FROM legacy_names WHERE kind = 'title') USING (movie_id)
    WHERE first_piece <> 'userId' AND movie_id IS NOT NULL
    GROUP BY movie_id
), latest AS (
    SELECT count(*) AS review_count, coalesce(max(title), '') AS title
    FROM csv_reviews LEFT JOIN csv_titles USING (movie_id)
    GROUP BY movie_id
)
SELECT side, review_count, title, count(*) AS surplus
FROM (SELECT 'archived' AS side, * FROM (FROM archived EXCEPT ALL FROM latest)
      UNION ALL
      SELECT 'current', * FROM (FROM latest EXCEPT ALL FROM archived))
GROUP BY ALL
