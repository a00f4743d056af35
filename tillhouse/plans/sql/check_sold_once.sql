WITH batched AS (
    SELECT id, created_at, row_number() OVER (ORDER BY created_at NULLS LAST, id) AS place,
           (place - 1) // 5000 + 1 AS batch_number
    FROM shop_users
)
SELECT batch_number, inventory_item_id, if(inventory_item_id IS NULL, 'null_unit', 'repeated') AS violation,
       count(*) AS item_rows, min(i.id) AS first_item_id
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id JOIN batched u ON u.id = o.user_id
GROUP BY batch_number, inventory_item_id
HAVING inventory_item_id IS NULL OR count(*) > 1
