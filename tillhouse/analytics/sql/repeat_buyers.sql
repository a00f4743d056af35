WITH placed AS (
    SELECT * FROM shop_orders
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
)
SELECT user_id, count(*) OVER customer AS order_count, min(created_at) OVER customer AS first_order_at,
       created_at AS second_order_at, order_id AS second_order_id,
       (second_order_at::DATE - first_order_at::DATE)::INTEGER AS days_to_second
FROM placed
WINDOW customer AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) = 2
