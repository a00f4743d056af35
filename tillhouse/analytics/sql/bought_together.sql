WITH members AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM members),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, a.n AS own, b.n AS other, count(*) AS pair_orders,
           (SELECT count(DISTINCT order_id) FROM members) AS baskets
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n
    HAVING count(*) >= 2
)
SELECT product_id AS product_a, companion_id AS product_b, pair_orders, own AS orders_a, other AS orders_b,
       pair_orders / baskets AS support, pair_orders / own AS confidence_ab, pair_orders / other AS confidence_ba,
       pair_orders * baskets / (own * other) AS lift
FROM pairs
WHERE product_id < companion_id
