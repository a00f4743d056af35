WITH sales AS (
    SELECT * FROM order_items
    WHERE returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
)
SELECT grain, date_trunc(grain, created_at)::DATE AS period_start, count(*) AS units,
       coalesce(sum(sale_price), 0)::DECIMAL(20,2) AS revenue
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM sales WHERE created_at IS NOT NULL)
GROUP BY grain, period_start
UNION ALL
SELECT 'total', NULL, count(*), coalesce(sum(sale_price), 0)::DECIMAL(20,2) FROM sales
