-- The feed rows that count as a review of some movie.
SELECT * FROM rating_feed WHERE NOT withdrawn AND movie_id IS NOT NULL
