WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, date_trunc('week', min(created_at))::DATE AS cohort_week FROM {{timed_rows}} GROUP BY user_id)
)
SELECT cohort_week, ((created_at::DATE - cohort_week) // 7)::INT AS week_offset, cohort_size,
    count(DISTINCT user_id) AS active_users, count(*) AS tx_count, active_users / cohort_size AS retention
FROM {{timed_rows}} JOIN cohorts USING (user_id) GROUP BY 1, 2, 3
