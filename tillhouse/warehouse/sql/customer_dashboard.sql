WITH sales AS (
    SELECT * FROM order_items
    WHERE returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
)
SELECT date_trunc('month', u.created_at)::DATE AS signup_month, traffic_source, count(DISTINCT u.id) AS signups,
       count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (s.created_at::DATE - u.created_at::DATE <= 30) AS activated,
       coalesce(sum(sale_price), 0)::DECIMAL(20,2) AS revenue, activated / signups AS activation_rate,
       revenue::DOUBLE / signups AS revenue_per_signup
FROM shop_users u LEFT JOIN sales s ON s.user_id = u.id
WHERE u.created_at IS NOT NULL
GROUP BY signup_month, traffic_source
