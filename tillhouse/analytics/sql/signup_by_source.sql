SELECT traffic_source, count(*) AS user_count, count(*) / sum(count(*)) OVER () AS user_share,
       rank() OVER (ORDER BY count(*) DESC) AS source_rank
FROM shop_users
GROUP BY traffic_source
