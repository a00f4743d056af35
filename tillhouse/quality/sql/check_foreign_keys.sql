WITH links(child_table, column_name, parent_table, row_id, key) AS (
    SELECT 'products', 'distribution_center_id', 'distribution_centers', id, distribution_center_id
    FROM products
    UNION ALL
    SELECT 'inventory_items', 'product_id', 'products', id, product_id FROM inventory_items
    UNION ALL
    SELECT 'inventory_items', 'product_distribution_center_id', 'distribution_centers', id,
           product_distribution_center_id
    FROM inventory_items
    UNION ALL
    SELECT 'shop_orders', 'user_id', 'shop_users', order_id, user_id FROM shop_orders
    UNION ALL
    SELECT 'order_items', 'order_id', 'shop_orders', id, order_id FROM order_items
    UNION ALL
    SELECT 'order_items', 'user_id', 'shop_users', id, user_id FROM order_items
    UNION ALL
    SELECT 'order_items', 'product_id', 'products', id, product_id FROM order_items
    UNION ALL
    SELECT 'order_items', 'inventory_item_id', 'inventory_items', id, inventory_item_id FROM order_items
    UNION ALL
    SELECT 'web_events', 'user_id', 'shop_users', id, user_id FROM web_events
),
parents(parent_table, key) AS (
    SELECT 'distribution_centers', id FROM distribution_centers
    UNION ALL SELECT 'products', id FROM products
    UNION ALL SELECT 'inventory_items', id FROM inventory_items
    UNION ALL SELECT 'shop_users', id FROM shop_users
    UNION ALL SELECT 'shop_orders', order_id FROM shop_orders
)
SELECT child_table, column_name, row_id, parent_table, key AS missing_key
FROM links ANTI JOIN parents USING (parent_table, key)
WHERE key IS NOT NULL
