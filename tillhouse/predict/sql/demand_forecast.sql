WITH demand AS (
    SELECT product_id, date_trunc('month', created_at)::DATE AS month FROM order_items
    WHERE product_id IN (SELECT id FROM products) AND created_at IS NOT NULL
      AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
),
calendar AS (
    SELECT product_id, unnest(generate_series(min(month), DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM demand GROUP BY product_id
)
SELECT product_id, month_start,
       count(*) FILTER (month < month_start AND month >= month_start - INTERVAL 3 MONTH) / 3 AS forecast_units,
       count(*) FILTER (month = month_start) AS actual_units
FROM calendar JOIN demand USING (product_id)
GROUP BY product_id, month_start
