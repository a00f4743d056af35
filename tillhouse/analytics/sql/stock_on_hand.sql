SELECT CASE grouping(warehouse_id, product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'warehouse' ELSE 'total' END AS grain,
       warehouse_id, product_id, count(*) AS units, coalesce(sum(cost), 0)::DECIMAL(20,2) AS stock_cost
FROM (SELECT *, product_distribution_center_id AS warehouse_id FROM inventory_items)
WHERE created_at < TIMESTAMP '2024-07-01' AND (sold_at IS NULL OR sold_at >= TIMESTAMP '2024-07-01')
GROUP BY ROLLUP (warehouse_id, product_id)
