-- Who gave which movie four to five stars.
-- uses: scored_ratings
SELECT DISTINCT user_id, movie_id FROM scored_ratings WHERE rating >= 4
