WITH placed AS (
    SELECT * FROM shop_orders
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
)
SELECT user_id, count(*) AS order_count, max(created_at) AS last_order_at,
       (DATE '2024-07-01' - last_order_at::DATE)::INTEGER AS days_inactive
FROM placed
WHERE created_at < TIMESTAMP '2024-07-01'
GROUP BY user_id
HAVING last_order_at < TIMESTAMP '2024-07-01' - INTERVAL 90 DAY
