-- The figures of each rated movie id, with its one title.
-- uses: movie_figures, movie_titles
SELECT movie_id, coalesce(title, '') AS title, avg_rating, review_count
FROM movie_figures LEFT JOIN movie_titles USING (movie_id)
