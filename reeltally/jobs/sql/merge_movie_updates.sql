WITH starting AS (
    SELECT * FROM movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id
                               ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) = 1
), deciding AS (
    SELECT * FROM movie_updates
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT movie_id, title, genres, 'kept' AS outcome FROM starting ANTI JOIN deciding USING (movie_id)
UNION ALL
SELECT d.movie_id, d.title, d.genres,
       CASE WHEN s.movie_id IS NULL THEN 'added'
            WHEN d.title IS DISTINCT FROM s.title OR d.genres IS DISTINCT FROM s.genres THEN 'changed'
            ELSE 'kept' END
FROM deciding d LEFT JOIN starting s ON s.movie_id = d.movie_id
WHERE NOT removed
