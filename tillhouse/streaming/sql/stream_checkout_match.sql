SELECT order_id, e.id AS event_id, o.user_id, o.created_at AS ordered_at, e.created_at AS event_at, session_id,
       traffic_source
FROM shop_orders o
LEFT JOIN (SELECT * FROM web_events WHERE event_type = 'purchase') e
    ON e.user_id = o.user_id AND e.created_at BETWEEN o.created_at - INTERVAL 5 MINUTE
        AND o.created_at + INTERVAL 5 MINUTE
