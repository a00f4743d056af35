WITH sales AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, sale_price FROM order_items
    WHERE returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM sales
),
months AS (
    SELECT month_start, coalesce(sum(sale_price), 0)::DECIMAL(20,2) AS revenue
    FROM calendar LEFT JOIN sales USING (month_start) GROUP BY month_start
)
SELECT *, lag(revenue) OVER in_time AS previous_month_revenue, lag(revenue, 12) OVER in_time AS previous_year_revenue,
       (revenue - previous_month_revenue)::DOUBLE / nullif(previous_month_revenue, 0)::DOUBLE AS month_growth,
       (revenue - previous_year_revenue)::DOUBLE / nullif(previous_year_revenue, 0)::DOUBLE AS year_growth
FROM months
WINDOW in_time AS (ORDER BY month_start)
