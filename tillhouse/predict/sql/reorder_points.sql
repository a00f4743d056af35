WITH demand AS (
    SELECT product_id, DATE '2024-07-01' - created_at::DATE AS days_back, count(*) AS units FROM order_items
    WHERE lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
    GROUP BY ALL
),
points AS (
    SELECT product_id, avg(coalesce(units, 0)) AS mean_daily, stddev_samp(coalesce(units, 0)) AS stddev_daily,
           14 * mean_daily + 1.65 * stddev_daily * sqrt(14) AS reorder_point
    FROM (SELECT id AS product_id, unnest(generate_series(1, 180)) AS days_back FROM products)
    LEFT JOIN demand USING (product_id, days_back)
    GROUP BY product_id
),
stock AS (
    SELECT product_id, count(*) AS held FROM inventory_items
    WHERE created_at < TIMESTAMP '2024-07-01' AND (sold_at IS NULL OR sold_at >= TIMESTAMP '2024-07-01')
    GROUP BY product_id
)
SELECT points.*, coalesce(held, 0) AS units_on_hand, units_on_hand < reorder_point AS needs_reorder
FROM points LEFT JOIN stock USING (product_id)
