SELECT i.id AS order_item_id, i.order_id, i.user_id, i.product_id, i.inventory_item_id, i.status, i.created_at,
       i.sale_price, o.status AS order_status, o.created_at AS order_created_at, u.country, u.age, u.gender,
       p.category, p.brand, p.cost AS product_cost, n.created_at AS unit_received_at,
       n.product_distribution_center_id AS warehouse_id, w.name AS warehouse_name,
       i.returned_at IS NULL AND lower(trim(i.status, ' ')) IS DISTINCT FROM 'cancelled' AS is_sale,
       i.sale_price - p.cost AS margin
FROM order_items i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN shop_users u ON u.id = i.user_id
LEFT JOIN products p ON p.id = i.product_id
LEFT JOIN inventory_items n ON n.id = i.inventory_item_id
LEFT JOIN distribution_centers w ON w.id = n.product_distribution_center_id
