WITH placed AS (
    SELECT * FROM shop_orders
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
),
active AS (SELECT DISTINCT user_id, date_trunc('month', created_at)::DATE AS month_start FROM placed)
SELECT a.month_start, count(*) AS buyers, count(*) - count(b.user_id) AS churned, churned / buyers AS churn_rate
FROM active a LEFT JOIN active b ON b.user_id = a.user_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
WHERE a.month_start < (SELECT max(month_start) FROM active)
GROUP BY a.month_start
