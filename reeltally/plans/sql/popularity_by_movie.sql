-- uses: titled_figures
SELECT movie_id, row_number() OVER (ORDER BY review_count, title, movie_id) AS place,
       review_count, title
FROM titled_figures
