WITH sales AS (
    SELECT category, date_diff('month', DATE '2024-07-01', created_at) AS x, sale_price
    FROM order_items i LEFT JOIN products p ON p.id = i.product_id
    WHERE created_at < TIMESTAMP '2024-07-01'
      AND returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
),
calendar AS (SELECT category, unnest(range((SELECT min(x) FROM sales), 0)) AS x FROM sales GROUP BY category),
history AS (
    SELECT c.category, c.x, count(s.x) AS units, coalesce(sum(sale_price), 0)::DOUBLE AS revenue
    FROM calendar c LEFT JOIN sales s ON s.category IS NOT DISTINCT FROM c.category AND s.x = c.x
    GROUP BY c.category, c.x
)
SELECT category, (DATE '2024-07-01' + to_months(ahead))::DATE AS month_start, count(*)::INTEGER AS history_months,
       greatest(0, if(count(*) = 1, avg(units), regr_intercept(units, x) + ahead * regr_slope(units, x)))
           AS forecast_units,
       greatest(0, if(count(*) = 1, avg(revenue), regr_intercept(revenue, x) + ahead * regr_slope(revenue, x)))
           AS forecast_revenue
FROM (SELECT *, unnest([0, 1, 2]) AS ahead FROM history)
GROUP BY category, ahead
