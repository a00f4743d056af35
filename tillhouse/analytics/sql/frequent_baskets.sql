WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
),
sets(products, baskets) AS (
    SELECT [product_id], list(order_id) FROM members GROUP BY product_id HAVING count(*) >= 5
    UNION ALL
    SELECT list_append(products, product_id), list(order_id)
    FROM (SELECT products, unnest(baskets) AS order_id FROM sets) JOIN members USING (order_id)
    WHERE product_id > products[-1]
    GROUP BY products, product_id
    HAVING count(*) >= 5
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size, len(baskets) AS order_count,
       len(baskets) / (SELECT count(DISTINCT order_id) FROM members) AS support
FROM sets
WHERE len(products) > 1
