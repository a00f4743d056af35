WITH keyed AS (
    SELECT 'shop_users' AS table_name, lower(trim(email, ' ')) AS key_value, to_json(t) AS content
    FROM (SELECT * EXCLUDE (id) FROM shop_users) t
    UNION ALL SELECT 'products', sku, to_json(t) FROM (SELECT * EXCLUDE (id) FROM products) t
    UNION ALL SELECT 'order_items', inventory_item_id::VARCHAR, to_json(t)
    FROM (SELECT * EXCLUDE (id) FROM order_items) t
    UNION ALL SELECT 'inventory_feed', id::VARCHAR, to_json(t) FROM inventory_feed t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS versions
FROM keyed
WHERE key_value <> ''
GROUP BY table_name, key_value
HAVING count(*) > 1
