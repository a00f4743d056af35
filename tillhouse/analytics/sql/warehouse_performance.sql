WITH earnings AS (
    SELECT inventory_item_id, sum(sale_price) AS earned FROM order_items
    WHERE returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
    GROUP BY inventory_item_id
)
SELECT w.id AS warehouse_id, name, count(n.id) AS units_received, count(sold_at) AS units_sold,
       units_received - units_sold AS units_on_hand, units_sold / nullif(units_received, 0) AS sell_through,
       units_on_hand / nullif(sum(units_on_hand) OVER (), 0) AS stock_share,
       coalesce(sum(earned), 0)::DECIMAL(20,2) AS revenue
FROM distribution_centers w
LEFT JOIN inventory_items n ON n.product_distribution_center_id = w.id
LEFT JOIN earnings e ON e.inventory_item_id = n.id
GROUP BY w.id, name
