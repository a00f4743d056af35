SELECT created_at::DATE AS sale_date, category, count(*) AS units,
       coalesce(sum(sale_price), 0)::DECIMAL(20,2) AS revenue
FROM order_items i LEFT JOIN products p ON p.id = i.product_id
WHERE created_at IS NOT NULL AND returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
GROUP BY sale_date, category
