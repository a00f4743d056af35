WITH lifecycles AS (
    SELECT 'shop_orders' AS table_name, order_id AS id, status, created_at, shipped_at, delivered_at, returned_at
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', id, status, created_at, shipped_at, delivered_at, returned_at FROM order_items
)
SELECT 'shop_users' AS table_name, id AS row_id, 'age_range' AS rule_name FROM shop_users
WHERE age NOT BETWEEN 0 AND 120
UNION ALL SELECT 'shop_users', id, 'latitude_range' FROM shop_users WHERE latitude NOT BETWEEN -90 AND 90
UNION ALL SELECT 'shop_users', id, 'longitude_range' FROM shop_users WHERE longitude NOT BETWEEN -180 AND 180
UNION ALL SELECT 'shop_users', id, 'email_form' FROM shop_users WHERE email NOT LIKE '%@%'
UNION ALL SELECT 'products', id, 'cost_above_price' FROM products WHERE cost > retail_price
UNION ALL SELECT 'inventory_items', id, 'sold_before_created' FROM inventory_items WHERE sold_at < created_at
UNION ALL SELECT 'order_items', id, 'price_not_positive' FROM order_items WHERE sale_price <= 0
UNION ALL SELECT table_name, id, 'shipped_before_created' FROM lifecycles WHERE shipped_at < created_at
UNION ALL SELECT table_name, id, 'delivered_before_shipped' FROM lifecycles WHERE delivered_at < shipped_at
UNION ALL SELECT table_name, id, 'returned_before_delivered' FROM lifecycles WHERE returned_at < delivered_at
UNION ALL SELECT table_name, id, 'unknown_status' FROM lifecycles
          WHERE status NOT IN ('Processing', 'Shipped', 'Complete', 'Returned', 'Cancelled')
