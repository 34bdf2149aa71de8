-- uses: csv_reviews, csv_titles
SELECT row_number() OVER (ORDER BY review_count, title) AS place, *
FROM (SELECT count(*) AS review_count, coalesce(max(title), '') AS title
      FROM csv_reviews LEFT JOIN csv_titles USING (movie_id)
      GROUP BY movie_id)
