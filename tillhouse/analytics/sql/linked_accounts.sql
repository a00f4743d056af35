WITH RECURSIVE accounts AS (
    SELECT id, nullif(lower(trim(COLUMNS('email|street_address|postal_code'), ' ')), '') FROM shop_users
),
links AS (
    SELECT a.id, b.id AS other FROM accounts a JOIN accounts b USING (email)
    UNION
    SELECT a.id, b.id FROM accounts a JOIN accounts b USING (street_address, postal_code)
),
reached(id, origin) AS (
    SELECT id, id FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.id = a.id AND l.other < a.id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id)
)
SELECT id AS user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY id
