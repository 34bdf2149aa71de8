-- uses: dated_ratings
WITH used AS (
    SELECT user_id, CAST(date_trunc('month', rated_day) AS DATE) AS month_start,
           min(month_start) OVER (PARTITION BY user_id) AS cohort_month
    FROM dated_ratings WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM used GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS months_later,
       count(DISTINCT user_id) AS active_users, cohort_size,
       count(DISTINCT user_id) / cohort_size AS active_share
FROM used JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
