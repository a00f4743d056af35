WITH items AS (
    SELECT u.product_distribution_center_id AS warehouse_id, i.created_at::DATE AS created, shipped_at::DATE AS shipped,
           least(delivered_at, returned_at)::DATE AS closed, sale_price
    FROM order_items i LEFT JOIN inventory_items u ON u.id = i.inventory_item_id
    WHERE i.created_at IS NOT NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
),
calendar AS (
    SELECT unnest(generate_series(min(created), max(created), INTERVAL 1 DAY))::DATE AS backlog_date FROM items
),
open_items AS (
    SELECT *, coalesce(shipped > backlog_date, true) AS waits
    FROM items JOIN calendar ON created <= backlog_date AND backlog_date < coalesce(closed, DATE 'infinity')
)
SELECT warehouse_id, backlog_date, count(*) FILTER (waits) AS waiting_items,
       count(*) FILTER (NOT waits) AS in_transit_items, coalesce(sum(sale_price), 0)::DECIMAL(20,2) AS open_value,
       (backlog_date - min(created) FILTER (waits))::INTEGER AS oldest_wait_days
FROM open_items
GROUP BY warehouse_id, backlog_date
