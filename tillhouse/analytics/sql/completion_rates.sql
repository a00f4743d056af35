SELECT date_trunc('month', created_at)::DATE AS month_start, count(*) AS order_count, count(shipped_at) AS shipped,
       count(shipped_at) FILTER (delivered_at IS NOT NULL) AS shipped_and_delivered,
       count(delivered_at) FILTER (returned_at IS NULL) AS completed,
       shipped_and_delivered / nullif(shipped, 0) AS delivery_success, completed / order_count AS completion_rate
FROM shop_orders
GROUP BY month_start
