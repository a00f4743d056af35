WITH batched AS (
    SELECT id, created_at, row_number() OVER (ORDER BY created_at NULLS LAST, id) AS place,
           (place - 1) // 5000 + 1 AS batch_number
    FROM shop_users
),
screened AS (
    SELECT i.id,
           (i.inventory_item_id IN (SELECT id FROM inventory_items)
            AND i.id = min(i.id) OVER (PARTITION BY u.batch_number, i.inventory_item_id)
            AND (i.product_id IS NULL OR i.product_id IN (SELECT id FROM products))
            AND (i.user_id IS NULL OR named.batch_number <= u.batch_number)) IS TRUE AS sound
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN batched u ON u.id = o.user_id
    LEFT JOIN batched named ON named.id = i.user_id
),
-- sound is null for a row that no batch carries.
fates(table_name, sound) AS (
    SELECT 'shop_users', true FROM shop_users
    UNION ALL SELECT 'shop_orders', nullif(user_id IN (SELECT id FROM shop_users), false) FROM shop_orders
    UNION ALL SELECT 'web_events', nullif(user_id IN (SELECT id FROM shop_users), false) FROM web_events
    UNION ALL SELECT 'order_items', sound FROM order_items LEFT JOIN screened USING (id)
)
SELECT table_name, count(*) AS raw_rows, count(*) FILTER (sound) AS loaded_rows,
       count(*) FILTER (NOT sound) AS quarantined_rows, count(*) - count(sound) AS left_behind_rows,
       0::BIGINT AS missing, 0::BIGINT AS doubled, 0::BIGINT AS unexpected, 0::BIGINT AS changed
FROM fates
GROUP BY table_name
