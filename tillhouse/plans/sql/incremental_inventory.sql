WITH batched AS (
    SELECT id, created_at, row_number() OVER (ORDER BY created_at NULLS LAST, id) AS place,
           (place - 1) // 5000 + 1 AS batch_number
    FROM shop_users
),
screened AS (
    SELECT i.*, u.batch_number,
           (i.inventory_item_id IN (SELECT id FROM inventory_items)
            AND i.id = min(i.id) OVER (PARTITION BY u.batch_number, i.inventory_item_id)
            AND (i.product_id IS NULL OR i.product_id IN (SELECT id FROM products))
            AND (i.user_id IS NULL OR named.batch_number <= u.batch_number)) IS TRUE AS sound
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN batched u ON u.id = o.user_id
    LEFT JOIN batched named ON named.id = i.user_id
),
offers AS (
    SELECT inventory_item_id AS id, batch_number FROM screened WHERE sound
    UNION ALL
    SELECT n.id, batch_number
    FROM inventory_items n
    JOIN (SELECT batch_number, max(created_at) AS cutoff FROM batched GROUP BY batch_number) ON n.created_at <= cutoff
),
loaded AS (SELECT id, min(batch_number) AS loaded_batch FROM offers GROUP BY id),
first_sales AS (
    SELECT inventory_item_id AS id, created_at AS sold_at, batch_number AS sold_batch
    FROM screened
    WHERE sound AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inventory_item_id ORDER BY batch_number) = 1
)
SELECT id, product_id, loaded_batch, s.sold_at, sold_batch
FROM loaded JOIN inventory_items USING (id) LEFT JOIN first_sales s USING (id)
