WITH placed AS (
    SELECT * FROM shop_orders
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
),
cohorts AS (
    SELECT user_id, date_trunc('month', min(created_at))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM placed GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, created_at)::INTEGER AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM placed JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_since, cohort_size
