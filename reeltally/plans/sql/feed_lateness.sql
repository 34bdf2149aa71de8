WITH lags AS (
    SELECT delivery_no,
           CASE WHEN rated_at > 0 AND rated_at < 4000000000 THEN received_at - rated_at END AS lag
    FROM rating_feed
)
SELECT delivery_no, count(*) AS row_count, count(*) - count(lag) AS undated_rows,
       count(*) FILTER (lag < 0) AS early_rows,
       count(*) FILTER (lag > 3600) AS over_hour_rows,
       count(*) FILTER (lag > 86400) AS over_day_rows,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag,
       max(lag) AS max_lag
FROM lags
GROUP BY delivery_no
