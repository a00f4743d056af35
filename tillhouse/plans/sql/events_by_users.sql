SELECT * FROM web_events WHERE user_id IN (SELECT id FROM shop_users) ORDER BY created_at NULLS LAST, id
