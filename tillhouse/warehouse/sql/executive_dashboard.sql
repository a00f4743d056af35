WITH activity AS (
    SELECT created_at, id AS signup FROM shop_users
    UNION ALL BY NAME SELECT created_at, session_id FROM web_events
    UNION ALL BY NAME SELECT created_at, order_id FROM shop_orders
    UNION ALL BY NAME SELECT created_at, returned_at FROM order_items
    UNION ALL BY NAME SELECT created_at, id AS sale, user_id, sale_price FROM order_items
                      WHERE returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
)
SELECT date_trunc('month', created_at)::DATE AS month_start, count(signup) AS new_users,
       count(DISTINCT session_id) AS visits, count(order_id) AS order_count, count(sale) AS units,
       count(DISTINCT user_id) AS buyers, coalesce(sum(sale_price), 0)::DECIMAL(20,2) AS revenue,
       count(returned_at) AS returned_items, revenue::DOUBLE / nullif(visits, 0) AS revenue_per_visit
FROM activity
WHERE created_at IS NOT NULL
GROUP BY month_start
