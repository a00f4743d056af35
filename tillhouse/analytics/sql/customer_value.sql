WITH sales AS (
    SELECT * FROM order_items
    WHERE returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
),
customers AS (
    SELECT user_id, coalesce(sum(sale_price), 0)::DECIMAL(20,2) AS revenue,
           coalesce(sum(sale_price - cost), 0)::DECIMAL(20,2) AS margin, count(DISTINCT order_id) AS order_count
    FROM sales s LEFT JOIN products p ON p.id = s.product_id
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, (row_number() OVER (ORDER BY revenue DESC, user_id))::INTEGER AS value_rank, revenue, margin,
       order_count,
       revenue::DOUBLE / nullif((SELECT sum(sale_price) FROM sales), 0)::DOUBLE AS revenue_share
FROM customers
QUALIFY value_rank <= 100
