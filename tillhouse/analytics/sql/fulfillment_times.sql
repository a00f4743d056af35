WITH spans AS (
    SELECT product_distribution_center_id AS warehouse_id, unnest([1, 2, 3, 4]) AS turn,
           unnest(['ship', 'deliver', 'return', 'fulfil']) AS stage, unnest([48, 96, 168, 144]) AS target,
           epoch_us(unnest([shipped_at, delivered_at, returned_at, delivered_at]))
               - epoch_us(unnest([i.created_at, shipped_at, delivered_at, i.created_at])) AS micros
    FROM order_items i LEFT JOIN inventory_items n ON n.id = i.inventory_item_id
)
SELECT warehouse_id, stage, count(*) AS item_count, avg(micros) / 3.6e9 AS mean_hours,
       quantile_cont(micros, 0.5) / 3.6e9 AS median_hours, quantile_cont(micros, 0.9) / 3.6e9 AS p90_hours,
       count(*) FILTER (micros <= target * 3600000000) / count(*) AS within_target,
       turn < 4 AND row_number() OVER (PARTITION BY warehouse_id ORDER BY turn = 4, median_hours DESC, turn) = 1
           AS bottleneck
FROM spans
WHERE micros >= 0
GROUP BY warehouse_id, stage, turn
