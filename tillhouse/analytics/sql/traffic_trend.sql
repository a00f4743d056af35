WITH dated AS (
    SELECT *, date_trunc('month', created_at)::DATE AS month_start,
           min(month_start) OVER (PARTITION BY user_id) AS first_month
    FROM web_events
    WHERE created_at IS NOT NULL
),
months AS (
    SELECT month_start, count(*) AS event_count,
           count(DISTINCT session_id) AS visits, count(DISTINCT user_id) AS visitors,
           count(DISTINCT user_id) FILTER (first_month = month_start) AS new_visitors,
           count(DISTINCT user_id) FILTER (first_month < month_start) AS returning_visitors
    FROM dated GROUP BY month_start
)
SELECT m.*, (m.visitors - p.visitors) / nullif(p.visitors, 0) AS visitor_growth
FROM months m LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
