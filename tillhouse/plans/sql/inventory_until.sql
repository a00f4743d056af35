SELECT *, row_number() OVER (ORDER BY created_at, id) AS row_position
FROM inventory_items
WHERE created_at <= TIMESTAMP '2024-07-01'
