WITH runs(run, cutoff) AS (
    VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP '2024-08-01'), (3, TIMESTAMP '2024-09-01'), (4, NULL)
),
seen AS (
    SELECT run, i.id AS order_item_id,
           {
               order_id: i.order_id, sale_price: i.sale_price,
               shipped_at: if(i.shipped_at >= cutoff, NULL, i.shipped_at),
               delivered_at: if(i.delivered_at >= cutoff, NULL, i.delivered_at),
               returned_at: if(i.returned_at >= cutoff, NULL, i.returned_at),
               user_id: if(cutoff IS NULL OR u.created_at < cutoff, u.id, NULL), product_id: p.id,
               warehouse_id: if(cutoff IS NULL OR unit.created_at < cutoff, w.id, NULL)
           } AS fact
    FROM runs JOIN order_items i ON cutoff IS NULL OR i.created_at < cutoff
    LEFT JOIN shop_users u ON u.id = i.user_id
    LEFT JOIN products p ON p.id = i.product_id
    LEFT JOIN inventory_items unit ON unit.id = i.inventory_item_id
    LEFT JOIN distribution_centers w ON w.id = unit.product_distribution_center_id
),
changes AS (
    SELECT * FROM seen QUALIFY fact IS DISTINCT FROM lag(fact) OVER (PARTITION BY order_item_id ORDER BY run)
)
SELECT order_item_id, unnest(arg_max(fact, run)), min(run) AS inserted_run, count(*)::INTEGER AS versions,
       max(run) AS changed_run
FROM changes
GROUP BY order_item_id
