WITH placed AS (
    SELECT id, created_at, row_number() OVER (ORDER BY created_at NULLS LAST, id) AS place,
           (place - 1) // ((count(*) OVER () + 3) // 4) + 1 AS batch_number
    FROM shop_users
),
stages AS (
    SELECT stage, least([0, 1, 1, 4, 4, 4][stage], batches) AS loaded, if(stage = 6, 0, loaded) AS recorded
    FROM (SELECT unnest([1, 2, 3, 4, 5, 6]) AS stage, coalesce(max(batch_number), 0) AS batches FROM placed)
)
SELECT stage, recorded AS last_batch_number,
       (SELECT count(*) FROM placed WHERE batch_number <= recorded) AS last_user_offset,
       (SELECT min(created_at) FROM placed WHERE batch_number = recorded) AS batch_min_created_at,
       (SELECT max(created_at) FROM placed WHERE batch_number = recorded) AS batch_max_created_at,
       (SELECT count(*) FROM placed WHERE batch_number <= loaded) AS user_rows,
       (SELECT count(*) FROM shop_orders o JOIN placed u ON u.id = o.user_id WHERE batch_number <= loaded)
           AS order_rows,
       (SELECT count(*) FROM order_items JOIN shop_orders o USING (order_id) JOIN placed u ON u.id = o.user_id
        WHERE batch_number <= loaded) AS item_rows,
       (SELECT count(*) FROM web_events e JOIN placed u ON u.id = e.user_id WHERE batch_number <= loaded) AS event_rows
FROM stages
