-- uses: feed_reviews, movie_titles
SELECT movie_id, coalesce(max(title), '') AS title, avg(rating) AS avg_rating,
       count(*) AS review_count
FROM feed_reviews LEFT JOIN movie_titles USING (movie_id)
GROUP BY movie_id
HAVING count(*) > 10 AND avg(rating) > 4
