WITH units AS (
    SELECT product_category AS category, cost, date_trunc('month', created_at)::DATE AS enters,
           if(sold_at IS NULL, NULL, date_trunc('month', greatest(sold_at, created_at))::DATE) AS leaves
    FROM inventory_items
    WHERE created_at IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(enters), max(coalesce(leaves, enters)), INTERVAL 1 MONTH))::DATE AS month_start
    FROM units
)
SELECT category, month_start,
       coalesce(sum(if(enters < month_start AND (leaves < month_start) IS NOT TRUE, cost, 0)), 0)::DECIMAL(20,2)
           AS opening_cost,
       coalesce(sum(if(enters = month_start, cost, 0)), 0)::DECIMAL(20,2) AS received_cost,
       coalesce(sum(if(leaves = month_start, cost, 0)), 0)::DECIMAL(20,2) AS sold_cost,
       (opening_cost + received_cost - sold_cost)::DECIMAL(20,2) AS closing_cost,
       2 * sold_cost::DOUBLE / nullif(opening_cost + closing_cost, 0)::DOUBLE AS turnover
FROM (SELECT *, unnest((SELECT list(month_start) FROM calendar)) AS month_start FROM units)
GROUP BY category, month_start
