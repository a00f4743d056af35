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
),
relationships(child_table, column_name, parent_table) AS (
    VALUES ('products', 'distribution_center_id', 'distribution_centers'),
           ('inventory_items', 'product_id', 'products'),
           ('inventory_items', 'product_distribution_center_id', 'distribution_centers'),
           ('shop_orders', 'user_id', 'shop_users'),
           ('order_items', 'order_id', 'shop_orders'),
           ('order_items', 'user_id', 'shop_users'),
           ('order_items', 'product_id', 'products'),
           ('order_items', 'inventory_item_id', 'inventory_items'),
           ('web_events', 'user_id', 'shop_users')
)
SELECT child_table, column_name, parent_table, count(row_id) AS child_rows, count(row_id) - count(key) AS null_rows,
       count(key) FILTER (NOT known) AS orphan_rows, count(DISTINCT key) FILTER (NOT known) AS missing_parents,
       (null_rows + orphan_rows) / nullif(child_rows, 0) AS failed_share
FROM relationships LEFT JOIN (
    SELECT *, EXISTS (SELECT 1 FROM parents p WHERE p.parent_table = l.parent_table AND p.key = l.key) AS known
    FROM links l
) USING (child_table, column_name, parent_table)
GROUP BY child_table, column_name, parent_table
