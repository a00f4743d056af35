SELECT product_distribution_center_id AS warehouse_id, country, count(DISTINCT user_id) AS customers,
       count(*) AS item_count, customers / sum(customers) OVER (PARTITION BY warehouse_id) AS customer_share
FROM order_items i JOIN shop_users u ON u.id = i.user_id JOIN inventory_items n ON n.id = i.inventory_item_id
WHERE product_distribution_center_id IS NOT NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
GROUP BY warehouse_id, country
