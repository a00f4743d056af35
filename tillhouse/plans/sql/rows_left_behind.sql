WITH stranded_orders AS (
    SELECT * FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = o.user_id)
)
SELECT 'shop_orders' AS table_name, order_id AS row_id, if(user_id IS NULL, 'null_user', 'unknown_user') AS reason
FROM stranded_orders
UNION ALL
SELECT 'web_events', id, if(user_id IS NULL, 'null_user', 'unknown_user')
FROM web_events e WHERE NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = e.user_id)
UNION ALL
SELECT 'order_items', id, if(order_id IS NULL, 'null_order', 'unknown_order')
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'order_items', id, 'order_left_behind' FROM order_items WHERE order_id IN (SELECT order_id FROM stranded_orders)
