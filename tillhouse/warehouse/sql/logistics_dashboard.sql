WITH routes AS (
    SELECT w.id AS warehouse_id, shipped_at, delivered_at, returned_at,
           CASE WHEN abs(w.latitude) <= 90 AND abs(u.latitude) <= 90
                     AND abs(w.longitude) <= 180 AND abs(u.longitude) <= 180
           THEN 2 * 6371 * asin(sqrt(least(1,
               sin(radians(u.latitude - w.latitude) / 2) ^ 2
               + cos(radians(u.latitude)) * cos(radians(w.latitude)) * sin(radians(u.longitude - w.longitude) / 2) ^ 2
           ))) END AS km
    FROM order_items i
    JOIN inventory_items n ON n.id = i.inventory_item_id
    JOIN distribution_centers w ON w.id = n.product_distribution_center_id
    LEFT JOIN shop_users u ON u.id = i.user_id
    WHERE shipped_at IS NOT NULL
)
SELECT warehouse_id, floor(km / 2500)::BIGINT * 2500 AS from_km, count(*) AS item_count, avg(km) AS mean_km,
       avg(epoch_us(delivered_at) - epoch_us(shipped_at)) FILTER (delivered_at >= shipped_at) / 3.6e9
           AS mean_transit_hours,
       count(returned_at) / count(*) AS return_rate
FROM routes
GROUP BY warehouse_id, from_km
