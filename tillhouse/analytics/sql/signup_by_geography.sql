SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END
           AS grain,
       country, state, city, count(*) AS user_count,
       count(*) / nullif((SELECT count(*) FROM shop_users), 0) AS user_share
FROM shop_users
GROUP BY ROLLUP (country, state, city)
