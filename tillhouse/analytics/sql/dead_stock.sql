WITH units AS (
    SELECT *, TIMESTAMP '2024-07-01' - INTERVAL 180 DAY AS threshold,
           created_at < TIMESTAMP '2024-07-01' AND (sold_at IS NULL OR sold_at >= TIMESTAMP '2024-07-01') AS held
    FROM inventory_items
    WHERE product_id IS NOT NULL
)
SELECT product_id, count(*) FILTER (held) AS units_on_hand,
       count(*) FILTER (held AND created_at < threshold) AS old_units,
       coalesce(sum(if(held, cost, 0)), 0)::DECIMAL(20,2) AS stock_cost,
       min(created_at) FILTER (held) AS oldest_received_at,
       max(sold_at) FILTER (sold_at < TIMESTAMP '2024-07-01') AS last_sold_at
FROM units
GROUP BY product_id
HAVING old_units > 0 AND count(*) FILTER (sold_at >= threshold AND sold_at < TIMESTAMP '2024-07-01') = 0
