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
),
families AS (
    SELECT child_table, column_name, count(row_id) AS children
    FROM relationships JOIN parents USING (parent_table) LEFT JOIN links USING (child_table, column_name, key)
    GROUP BY child_table, column_name, key
)
SELECT child_table, column_name, parent_table, if(column_name = 'inventory_item_id', '1:0..1', '1:N') AS declared,
       count(children) AS parents, count(*) FILTER (children = 0) AS childless, min(children) AS min_children,
       max(children) AS max_children, avg(children) AS mean_children,
       count(*) FILTER (column_name = 'inventory_item_id' AND children > 1) AS violations
FROM relationships LEFT JOIN families USING (child_table, column_name)
GROUP BY child_table, column_name, parent_table
