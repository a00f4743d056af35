WITH batched AS (
    SELECT id, created_at, row_number() OVER (ORDER BY created_at NULLS LAST, id) AS place,
           (place - 1) // 5000 + 1 AS batch_number
    FROM shop_users
)
SELECT batch_number, count(*) AS user_rows, max(place) AS last_user_offset,
       min(created_at) AS batch_min_created_at, max(created_at) AS batch_max_created_at
FROM batched
GROUP BY batch_number
