WITH editions(edition, until) AS (VALUES (1, 1705276800), (2, 9223372036854775807)),
changes AS (
    SELECT *, false AS withdrawn FROM ratings UNION ALL BY NAME SELECT * FROM rating_feed
), votes AS (
    SELECT edition, movie_id, rating
    FROM changes JOIN editions ON received_at IS NULL OR received_at < until
    WHERE user_id IS NOT NULL AND rated_at > 0 AND rated_at < 4000000000
      AND (withdrawn OR rating BETWEEN 0.5 AND 5)
    QUALIFY row_number() OVER (PARTITION BY edition, user_id, movie_id
                               ORDER BY rated_at DESC, feed_id DESC NULLS LAST, rating DESC) = 1
        AND NOT withdrawn
), entries AS (
    SELECT *, false AS removed FROM movies UNION ALL BY NAME SELECT * FROM movie_updates
), listed AS (
    SELECT edition, movie_id, title
    FROM entries JOIN editions ON changed_at IS NULL OR changed_at < until
    QUALIFY row_number() OVER (PARTITION BY edition, movie_id
                               ORDER BY changed_at DESC NULLS LAST, update_id DESC,
                                        title DESC NULLS LAST) = 1
        AND NOT removed
)
SELECT edition, title, count(*) AS vote_count, avg(rating) AS avg_rating,
       vote_count > 10 AND avg_rating > 4 AS top_rated
FROM votes JOIN listed USING (edition, movie_id)
GROUP BY edition, title
