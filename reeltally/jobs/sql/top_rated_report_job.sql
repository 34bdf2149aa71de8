-- uses: csv_reviews, csv_titles
SELECT row_number() OVER (ORDER BY avg_rating, title, review_count) AS place, *
FROM (SELECT coalesce(max(title), '') AS title, avg(rating) AS avg_rating,
             count(rating) AS review_count
      FROM csv_reviews LEFT JOIN csv_titles USING (movie_id)
      GROUP BY movie_id)
WHERE review_count > 10 AND avg_rating > 4
