WITH ordered AS (SELECT * FROM order_items WHERE lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'),
labelled AS (
    SELECT unnest(['product', 'category', 'customer', 'warehouse']) AS dimension, returned_at,
           unnest([i.product_id::VARCHAR, category, user_id::VARCHAR, product_distribution_center_id::VARCHAR]) AS label
    FROM ordered i
    LEFT JOIN products p ON p.id = i.product_id
    LEFT JOIN inventory_items n ON n.id = i.inventory_item_id
),
counts AS (
    SELECT dimension, label, count(*) AS item_count, count(returned_at) AS returned_items FROM labelled GROUP BY ALL
    UNION ALL
    SELECT 'overall', NULL, count(*), count(returned_at) FROM ordered
)
SELECT *, returned_items / nullif(item_count, 0) AS return_rate FROM counts
