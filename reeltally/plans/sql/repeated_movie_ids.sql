SELECT movie_id, count(*) AS catalog_rows, count(DISTINCT title) AS title_count,
       coalesce(max(title), '') AS kept_title, any_value(reviews) AS review_count,
       any_value(reviews) * (count(*) - 1) AS surplus_reviews
FROM (SELECT *, (SELECT count(*) FROM ratings r WHERE r.movie_id = m.movie_id) AS reviews
      FROM movies m WHERE movie_id IS NOT NULL)
GROUP BY movie_id
HAVING count(*) > 1
