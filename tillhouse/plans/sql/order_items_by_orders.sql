SELECT * FROM order_items
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE user_id IN (SELECT id FROM shop_users))
ORDER BY order_id, id
