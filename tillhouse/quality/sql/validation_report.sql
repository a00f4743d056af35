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
gaps AS (
    SELECT 'distribution_centers' AS table_name, count(*) AS total, count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))
    FROM distribution_centers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS total, count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))
    FROM products
    UNION ALL BY NAME
    SELECT 'inventory_items' AS table_name, count(*) AS total, count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))
    FROM inventory_items
    UNION ALL BY NAME
    SELECT 'shop_users' AS table_name, count(*) AS total, count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))
    FROM shop_users
    UNION ALL BY NAME
    SELECT 'shop_orders' AS table_name, count(*) AS total, count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))
    FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, count(*) AS total, count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))
    FROM order_items
    UNION ALL BY NAME
    SELECT 'web_events' AS table_name, count(*) AS total, count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))
    FROM web_events
),
comparisons AS (
    SELECT 'shop_orders' AS table_name, 'mismatch' AS check_name, 'num_of_item' AS column_name,
           list(num_of_item <> (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id)) AS failed
    FROM shop_orders o
    UNION ALL
    SELECT 'order_items', 'mismatch', 'user_id', list(i.user_id <> o.user_id)
    FROM order_items i JOIN shop_orders o USING (order_id)
    UNION ALL
    SELECT 'order_items', 'mismatch', 'product_id', list(i.product_id <> u.product_id)
    FROM order_items i JOIN inventory_items u ON u.id = i.inventory_item_id
    UNION ALL
    SELECT 'inventory_items', 'mismatch', 'product_retail_price', list(product_retail_price <> retail_price)
    FROM inventory_items u JOIN products p ON p.id = u.product_id
    UNION ALL
    SELECT 'order_items', 'resold', 'inventory_item_id', list(sales > 1)
    FROM (SELECT count(*) OVER (PARTITION BY inventory_item_id) AS sales FROM order_items
          WHERE inventory_item_id IS NOT NULL)
),
checks AS (
    SELECT table_name, 'missing' AS check_name, column_name, total AS rows_checked, total - filled AS rows_failed
    FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (table_name, total)) INTO NAME column_name VALUE filled)
    UNION ALL
    SELECT child_table, 'orphan', column_name, count(l.key), count(l.key) - count(p.key)
    FROM relationships LEFT JOIN links l USING (child_table, column_name)
         LEFT JOIN parents p ON p.parent_table = l.parent_table AND p.key = l.key
    GROUP BY child_table, column_name
    UNION ALL
    SELECT table_name, check_name, column_name, coalesce(list_count(failed), 0),
           coalesce(list_sum(failed::INTEGER[]), 0)::BIGINT
    FROM comparisons
)
SELECT *, rows_failed = 0 AS passed FROM checks
