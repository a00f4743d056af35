SELECT id, created_at, email, user_offset, user_offset // 5000 + 1 AS batch_number
FROM (SELECT *, row_number() OVER (ORDER BY created_at NULLS LAST, id) - 1 AS user_offset FROM shop_users)
