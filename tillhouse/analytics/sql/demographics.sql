WITH sales AS (
    SELECT * FROM order_items
    WHERE returned_at IS NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
),
banded AS (SELECT id, gender, if(age BETWEEN 0 AND 120, age // 10 * 10, NULL)::INTEGER AS age_band FROM shop_users)
SELECT ['both', 'age', 'gender', 'total'][grouping(age_band, gender) + 1] AS grain, age_band, gender,
       count(DISTINCT u.id) AS user_count, count(DISTINCT s.user_id) AS buyers,
       coalesce(sum(sale_price), 0)::DECIMAL(20,2) AS revenue
FROM banded u LEFT JOIN sales s ON s.user_id = u.id
GROUP BY CUBE (age_band, gender)
