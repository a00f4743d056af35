WITH labelled AS (
    SELECT unnest(['category', 'brand']) AS dimension, unnest([category, brand]) AS label, sale_price, cost
    FROM order_items i LEFT JOIN products p ON p.id = i.product_id
    WHERE returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
)
SELECT dimension, label, count(*) AS units, coalesce(sum(sale_price), 0)::DECIMAL(20,2) AS revenue,
       coalesce(sum(sale_price - cost), 0)::DECIMAL(20,2) AS margin,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY dimension), 0)::DOUBLE AS revenue_share,
       rank() OVER (PARTITION BY dimension ORDER BY revenue DESC) AS revenue_rank
FROM labelled
GROUP BY dimension, label
