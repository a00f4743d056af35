SELECT product_category AS category,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180' ELSE '181+' END
           AS age_bucket,
       count(*) AS units, coalesce(sum(cost), 0)::DECIMAL(20,2) AS stock_cost, avg(age) AS mean_age_days
FROM (SELECT *, DATE '2024-07-01' - created_at::DATE AS age FROM inventory_items)
WHERE created_at < TIMESTAMP '2024-07-01' AND (sold_at IS NULL OR sold_at >= TIMESTAMP '2024-07-01')
GROUP BY category, age_bucket
