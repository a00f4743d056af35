WITH sales AS (
    SELECT * FROM order_items
    WHERE returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
)
SELECT p.id AS product_id, name, category, count(s.id) AS units, units = 0 AS never_sold,
       max(created_at) AS last_sale_at
FROM products p LEFT JOIN sales s ON s.product_id = p.id
GROUP BY p.id, name, category
HAVING units <= 2
