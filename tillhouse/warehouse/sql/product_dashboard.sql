WITH sales AS (
    SELECT * FROM order_items
    WHERE returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
),
totals AS (
    SELECT id AS product_id, category,
           (SELECT count(*) FROM web_events WHERE split_part(uri, '?', 1) = '/product/' || p.id) AS page_views,
           (SELECT count(*) FROM sales s WHERE s.product_id = p.id) AS units,
           (SELECT coalesce(sum(sale_price), 0)::DECIMAL(20,2) FROM sales s WHERE s.product_id = p.id) AS revenue,
           (SELECT count(returned_at) FROM order_items i WHERE i.product_id = p.id) AS returned_items,
           (SELECT count(*) FROM inventory_items n WHERE n.product_id = p.id AND sold_at IS NULL) AS unsold_units
    FROM products p
)
SELECT *, units / nullif(page_views, 0) AS units_per_view FROM totals
