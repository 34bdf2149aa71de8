-- uses: feed_reviews
SELECT DATE '1970-01-01' + CAST(floor(rated_at / 86400) - days_back AS INTEGER) AS window_start,
       movie_id, count(*) AS review_count, avg(rating) AS avg_rating
FROM (SELECT *, unnest(range(7)) AS days_back FROM feed_reviews)
WHERE rated_at BETWEEN received_at - 259200 AND received_at + 3600
GROUP BY window_start, movie_id
