WITH fates AS (
    SELECT *, CASE WHEN lower(trim(status, ' ')) = 'cancelled' THEN 'cancelled'
                   WHEN returned_at IS NOT NULL THEN 'returned' ELSE 'kept' END AS fate
    FROM order_items
    WHERE created_at IS NOT NULL
)
SELECT date_trunc('month', created_at)::DATE AS month_start, department,
       coalesce(sum(sale_price), 0)::DECIMAL(20,2) AS ordered_value,
       coalesce(sum(if(fate = 'cancelled', sale_price, 0)), 0)::DECIMAL(20,2) AS cancelled_value,
       coalesce(sum(if(fate = 'returned', sale_price, 0)), 0)::DECIMAL(20,2) AS returned_value,
       coalesce(sum(if(fate = 'kept', sale_price, 0)), 0)::DECIMAL(20,2) AS revenue,
       coalesce(sum(if(fate = 'kept', sale_price - cost, 0)), 0)::DECIMAL(20,2) AS margin
FROM fates i LEFT JOIN products p ON p.id = i.product_id
GROUP BY month_start, department
