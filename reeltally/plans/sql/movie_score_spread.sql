SELECT * EXCLUDE (scores),
       [len([s FOR s IN scores IF s > (k - 1) / 2 AND s <= k / 2]) FOR k IN range(1, 11)] AS histogram
FROM (SELECT movie_id, count(*) AS score_count,
             quantile_cont(rating, 0.25) AS lower_quartile,
             quantile_cont(rating, 0.5) AS median_rating,
             quantile_cont(rating, 0.75) AS upper_quartile,
             stddev_samp(rating) AS stddev_rating, list(rating) AS scores
      FROM ratings
      WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
      GROUP BY movie_id
      HAVING count(*) > 10)
