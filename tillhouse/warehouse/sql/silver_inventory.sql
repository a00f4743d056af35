WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY inventory_item_id) AS claims
    FROM order_items
    WHERE created_at < '2024-07-01' AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
    QUALIFY row_number() OVER (PARTITION BY inventory_item_id ORDER BY created_at DESC, id DESC) = 1
),
units AS (
    SELECT u.id AS inventory_item_id, u.product_id, u.product_distribution_center_id AS warehouse_id, u.cost,
           u.created_at AS received_at, coalesce(c.claims, 0) AS claims, c.id AS order_item_id,
           c.created_at AS purchased_at, if(u.sold_at < '2024-07-01', u.sold_at, NULL) AS sold_at,
           if(c.shipped_at < '2024-07-01', c.shipped_at, NULL) AS shipped_at,
           if(c.delivered_at < '2024-07-01', c.delivered_at, NULL) AS delivered_at,
           if(c.returned_at < '2024-07-01', c.returned_at, NULL) AS returned_at
    FROM inventory_items u LEFT JOIN latest c ON c.inventory_item_id = u.id
    WHERE u.created_at < '2024-07-01'
)
SELECT *, CASE WHEN returned_at IS NOT NULL THEN 'returned' WHEN delivered_at IS NOT NULL THEN 'delivered'
               WHEN shipped_at IS NOT NULL THEN 'shipped' WHEN sold_at IS NOT NULL THEN 'sold'
               WHEN purchased_at IS NOT NULL THEN 'purchased' ELSE 'available' END AS stage
FROM units
