WITH offered AS (
    SELECT 'order_feed' AS table_name, order_id AS key_value, count(*) AS feed_rows,
           order_id IN (SELECT order_id FROM shop_orders) AS held
    FROM order_feed GROUP BY order_id
    UNION ALL
    SELECT 'inventory_feed', id, count(*), id IN (SELECT id FROM inventory_items) FROM inventory_feed GROUP BY id
)
SELECT table_name, key_value, 'null_key' AS violation, feed_rows FROM offered WHERE key_value IS NULL
UNION ALL
SELECT table_name, key_value, 'repeated', feed_rows FROM offered WHERE key_value IS NOT NULL AND feed_rows > 1
UNION ALL
SELECT table_name, key_value, 'exists', feed_rows FROM offered WHERE held
