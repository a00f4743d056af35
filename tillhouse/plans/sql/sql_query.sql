SELECT country, status, count(*) AS order_count,
       count(*) FILTER (o.created_at <= TIMESTAMP '2024-07-01') AS orders_until_cutoff,
       count(*) FILTER (contains(last_name, '''')) AS marked_orders
FROM shop_orders o LEFT JOIN shop_users u ON u.id = o.user_id
GROUP BY country, status
