WITH RECURSIVE offered AS (
    SELECT batch_no, order_id, dense_rank() OVER (ORDER BY batch_no) AS turn,
           order_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_no, order_id) > 1 AS repeated,
           EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = f.order_id) AS held,
           if(order_id IS NULL, [], list(batch_no) OVER (PARTITION BY order_id)) AS offered_in,
           user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = f.user_id) AS unknown_user
    FROM order_feed f
),
decided(turn, accepted_so_far) AS (
    SELECT 0::BIGINT, []::INTEGER[]
    UNION ALL
    SELECT o.turn,
           if(bool_or(order_id IS NULL OR repeated OR held OR unknown_user OR list_has_any(offered_in,
           accepted_so_far)),
              accepted_so_far, list_append(accepted_so_far, batch_no))
    FROM decided d JOIN offered o ON o.turn = d.turn + 1
    GROUP BY o.turn, batch_no, accepted_so_far
)
SELECT batch_no, count(*) AS offered_rows,
       count(*) FILTER (order_id IS NULL) AS null_keys,
       count(*) FILTER (repeated) AS repeated_keys,
       count(*) FILTER (held OR list_has_any(offered_in, earlier.accepted_so_far)) AS existing_keys,
       count(*) FILTER (unknown_user) AS unknown_users,
       list_contains(later.accepted_so_far, batch_no) AS accepted,
       (SELECT count(*) FROM shop_orders)
           + (SELECT count(*) FROM order_feed f WHERE list_contains(later.accepted_so_far, f.batch_no)) AS target_rows
FROM offered o JOIN decided earlier ON earlier.turn = o.turn - 1 JOIN decided later ON later.turn = o.turn
GROUP BY batch_no, later.accepted_so_far
