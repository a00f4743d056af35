SELECT product_id, product_distribution_center_id AS warehouse_id, count(*) AS units_received,
       count(*) FILTER (sold) AS units_sold, units_received - units_sold AS units_available
FROM (SELECT *, id IN (SELECT inventory_item_id FROM order_items) AS sold FROM inventory_items)
GROUP BY product_id, warehouse_id
