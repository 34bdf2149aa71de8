SELECT user_id, movie_id, rating, rated_at, withdrawn, min(received_at) AS first_received_at
FROM rating_feed
GROUP BY ALL
