-- The ratings with a believable time, and their UTC day.
SELECT *, DATE '1970-01-01' + CAST(rated_at // 86400 AS INTEGER) AS rated_day
FROM ratings
WHERE rated_at > 0 AND rated_at < 4000000000
