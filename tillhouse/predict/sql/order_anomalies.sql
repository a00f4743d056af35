WITH valued AS (
    SELECT order_id, o.user_id, coalesce(sum(sale_price), 0)::DECIMAL(20,2) AS order_value,
           (order_value * 100)::BIGINT AS cents
    FROM shop_orders o JOIN order_items USING (order_id)
    WHERE o.user_id IS NOT NULL
    GROUP BY order_id, o.user_id
),
centres AS (SELECT user_id, median(cents) AS centre FROM valued GROUP BY user_id HAVING count(*) >= 5),
spreads AS (
    SELECT user_id, centre, median(abs(cents - centre)) AS spread FROM valued JOIN centres USING (user_id) GROUP BY ALL
)
SELECT order_id, user_id, order_value, centre / 100 AS median_value, spread / 100 AS median_deviation,
       (cents - centre) / spread AS score
FROM valued JOIN spreads USING (user_id)
WHERE spread > 0 AND abs(cents - centre) > 5 * spread
