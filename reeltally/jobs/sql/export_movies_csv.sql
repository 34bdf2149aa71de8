SELECT array_to_string([CASE WHEN regexp_matches(f, '[",]') THEN '"' || replace(f, '"', '""') || '"'
                             ELSE coalesce(f, '') END
                        FOR f IN [CAST(movie_id AS VARCHAR), title, genres]], ',') AS line,
       movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres
FROM movies
