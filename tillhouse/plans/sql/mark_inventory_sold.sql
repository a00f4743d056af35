WITH offers AS (
    SELECT * FROM order_items WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inventory_item_id ORDER BY id) = 1
)
SELECT u.id, u.product_id, u.created_at, coalesce(u.sold_at, o.created_at) AS sold_at,
       if(u.sold_at IS NULL, o.id, NULL) AS marked_by
FROM inventory_items u LEFT JOIN offers o ON o.inventory_item_id = u.id
