SELECT i.id AS order_item_id, i.order_id, i.sale_price,
       coalesce(if(u.id < 0, u.id - 1, u.id), -1) AS customer_key,
       coalesce(if(p.id < 0, p.id - 1, p.id), -1) AS product_key,
       coalesce(if(w.id < 0, w.id - 1, w.id), -1) AS warehouse_key,
       coalesce(strftime(i.created_at, '%Y%m%d')::INTEGER, -1) AS date_key,
       u.id AS user_id, u.country, p.id AS product_id, p.category, w.id AS warehouse_id, i.created_at::DATE AS sale_date
FROM order_items i
LEFT JOIN shop_users u ON u.id = i.user_id
LEFT JOIN products p ON p.id = i.product_id
LEFT JOIN inventory_items n ON n.id = i.inventory_item_id
LEFT JOIN distribution_centers w ON w.id = n.product_distribution_center_id
