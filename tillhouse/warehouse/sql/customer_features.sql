WITH placed AS (
    SELECT * FROM shop_orders
    WHERE created_at < TIMESTAMP '2024-07-01' AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
),
bought AS (
    SELECT *, (returned_at < TIMESTAMP '2024-07-01') IS TRUE AS returned
    FROM order_items WHERE created_at < TIMESTAMP '2024-07-01' AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
)
SELECT id AS user_id, (DATE '2024-07-01' - created_at::DATE)::INTEGER AS tenure_days,
       (SELECT DATE '2024-07-01' - max(created_at)::DATE FROM placed o WHERE o.user_id = u.id)::INTEGER AS recency_days,
       (SELECT count(*) FROM placed o WHERE o.user_id = u.id) AS order_count,
       (SELECT count(*) FROM bought i WHERE i.user_id = u.id) AS item_count,
       (SELECT count(*) FROM bought i WHERE i.user_id = u.id AND returned) AS returned_items,
       (SELECT coalesce(sum(sale_price), 0)::DECIMAL(20,2) FROM bought i WHERE i.user_id = u.id AND NOT returned)
           AS spend,
       (SELECT count(DISTINCT session_id) FROM web_events e
        WHERE e.user_id = u.id AND e.created_at < TIMESTAMP '2024-07-01') AS visits
FROM shop_users u
WHERE created_at < TIMESTAMP '2024-07-01'
