-- uses: csv_reviews
SELECT movie_id, count(*) AS review_count FROM csv_reviews GROUP BY movie_id
