WITH valued AS (
    SELECT order_id, sum(sale_price)::DECIMAL(20,2) AS value, count(*) AS size
    FROM order_items
    WHERE order_id IS NOT NULL AND returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
    GROUP BY order_id
    HAVING value > 0
)
SELECT count(*) AS order_count, avg(value)::DOUBLE AS mean_value, avg(size) AS mean_items,
       first(order_id ORDER BY value DESC, order_id) AS largest_order_id, max(value) AS largest_value,
       first(order_id ORDER BY value, order_id) AS smallest_order_id, min(value) AS smallest_value
FROM valued
