WITH sales AS (
    SELECT i.*, date_trunc('month', created_at)::DATE AS month_start, category, cost
    FROM order_items i LEFT JOIN products p ON p.id = i.product_id
    WHERE created_at IS NOT NULL AND returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
)
SELECT CASE grouping(month_start, category) WHEN 0 THEN 'category' WHEN 1 THEN 'month' ELSE 'total' END AS grain,
       month_start, category, coalesce(sum(sale_price), 0)::DECIMAL(20,2) AS revenue,
       coalesce(sum(sale_price - cost), 0)::DECIMAL(20,2) AS margin,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyers
FROM sales
GROUP BY ROLLUP (month_start, category)
