WITH batched AS (
    SELECT id, created_at, row_number() OVER (ORDER BY created_at NULLS LAST, id) AS place,
           (place - 1) // 5000 + 1 AS batch_number
    FROM shop_users
)
SELECT 'shop_orders' AS table_name, o.order_id AS row_id, batch_number,
       row_number() OVER (PARTITION BY batch_number ORDER BY o.created_at NULLS LAST, o.order_id) AS row_position
FROM shop_orders o JOIN batched u ON u.id = o.user_id
UNION ALL
SELECT 'order_items', i.id, batch_number, row_number() OVER (PARTITION BY batch_number ORDER BY i.order_id, i.id)
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id JOIN batched u ON u.id = o.user_id
UNION ALL
SELECT 'web_events', e.id, batch_number,
       row_number() OVER (PARTITION BY batch_number ORDER BY e.created_at NULLS LAST, e.id)
FROM web_events e JOIN batched u ON u.id = e.user_id
