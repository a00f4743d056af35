WITH buyers AS (
    SELECT user_id, (DATE '2024-07-01' - max(created_at)::DATE)::INTEGER AS recency_days,
           count(DISTINCT order_id) AS frequency, coalesce(sum(sale_price), 0)::DECIMAL(20,2) AS spend
    FROM order_items
    WHERE user_id IS NOT NULL AND created_at < TIMESTAMP '2024-07-01'
      AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score,
       CASE WHEN least(recency_score, frequency_score, spend_score) >= 4 THEN 'best'
            WHEN recency_score <= 2 THEN 'lapsed' ELSE 'regular' END AS segment
FROM buyers
