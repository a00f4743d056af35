-- The job's batch_number depends on how the files arrived, so it is left out here.
SELECT id AS user_id, created_at,
       (SELECT count(*) FROM shop_orders o WHERE o.user_id = u.id) AS order_rows,
       (SELECT count(*) FROM order_items JOIN shop_orders o USING (order_id) WHERE o.user_id = u.id) AS item_rows,
       (SELECT count(*) FROM web_events e WHERE e.user_id = u.id) AS event_rows,
       (SELECT coalesce(sum(sale_price), 0)::DECIMAL(20,2) FROM order_items JOIN shop_orders o USING (order_id)
        WHERE o.user_id = u.id) AS item_value
FROM shop_users u
