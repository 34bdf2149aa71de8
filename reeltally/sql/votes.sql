-- Each user's latest on-scale rating of each movie.
-- uses: scored_ratings
SELECT * FROM scored_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
