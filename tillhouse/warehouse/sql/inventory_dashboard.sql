WITH units AS (
    SELECT *, created_at < TIMESTAMP '2024-07-01' AND (sold_at IS NULL OR sold_at >= TIMESTAMP '2024-07-01') AS held,
           sold_at < TIMESTAMP '2024-07-01' AND sold_at >= TIMESTAMP '2024-07-01' - INTERVAL 90 DAY AS sold
    FROM inventory_items
)
SELECT product_distribution_center_id AS warehouse_id, product_category AS category,
       count(*) FILTER (held) AS units_on_hand, count(*) FILTER (sold) AS units_sold,
       90 * units_on_hand / nullif(units_sold, 0) AS days_of_cover,
       count(DISTINCT product_id) - count(DISTINCT product_id) FILTER (held) AS sold_out_products
FROM units
WHERE held OR sold
GROUP BY warehouse_id, category
