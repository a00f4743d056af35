WITH sold AS (
    SELECT product_id, count(*) AS units_sold, sum(sold_at::DATE - created_at::DATE)::DOUBLE / count(*) AS mean_days
    FROM inventory_items
    WHERE product_id IS NOT NULL AND sold_at >= created_at
    GROUP BY product_id
)
SELECT *,
       CASE WHEN mean_days <= (SELECT list(mean_days ORDER BY mean_days)[(count(*) + 3) // 4] FROM sold) THEN 'fast'
            WHEN mean_days > (SELECT list(mean_days ORDER BY mean_days)[(3 * count(*) + 3) // 4] FROM sold) THEN 'slow'
            ELSE 'normal' END AS speed
FROM sold
