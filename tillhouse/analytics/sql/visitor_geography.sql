SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS grain, state, city,
       count(*) AS event_count, count(DISTINCT session_id) AS visits, count(DISTINCT user_id) AS visitors
FROM web_events
GROUP BY ROLLUP (state, city)
