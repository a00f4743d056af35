SELECT *, false AS inserted FROM inventory_items
UNION ALL
SELECT *, true
FROM inventory_feed
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM inventory_items)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY created_at, product_id, sold_at, cost, product_category, product_name, product_brand,
             product_retail_price, product_department, product_sku, product_distribution_center_id
)
