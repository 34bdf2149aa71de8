-- Every entry that a movie has had, with the time during which it was in force.
WITH states AS (
    SELECT *
    FROM (SELECT *, false AS removed FROM movies WHERE movie_id IS NOT NULL
          UNION ALL BY NAME
          SELECT * FROM movie_updates)
    QUALIFY row_number() OVER (PARTITION BY movie_id, changed_at
                               ORDER BY update_id DESC, title DESC NULLS LAST,
                                        genres DESC NULLS LAST) = 1
)
SELECT movie_id, row_number() OVER in_time AS version, title, genres,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM states
WINDOW in_time AS (PARTITION BY movie_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT removed
