-- uses: movie_figures, movie_titles
SELECT movie_id, 'unlisted' AS gap, NULL AS title, review_count, avg_rating
FROM movie_figures ANTI JOIN movie_titles USING (movie_id)
UNION ALL
SELECT movie_id, 'unrated', title, 0, NULL
FROM movie_titles ANTI JOIN movie_figures USING (movie_id)
