SELECT *, count(*) OVER (PARTITION BY order_id) AS copies
FROM order_feed
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY batch_no DESC, shipped_at DESC NULLS LAST, created_at, status, num_of_item, user_id
)
