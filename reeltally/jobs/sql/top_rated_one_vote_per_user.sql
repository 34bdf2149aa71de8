-- uses: titled_figures, votes
SELECT movie_id, title, avg(rating) AS avg_rating, count(*) AS vote_count,
       review_count - count(*) AS dropped_rows
FROM votes JOIN titled_figures USING (movie_id)
GROUP BY movie_id, title, review_count
HAVING count(*) > 10 AND avg(rating) > 4
