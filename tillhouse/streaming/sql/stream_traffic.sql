SELECT date_trunc('hour', created_at) AS hour_start, traffic_source, count(*) AS event_count,
       count(*) - count(user_id) AS anonymous_events, count(*) FILTER (event_type = 'purchase') AS purchases
FROM web_events
WHERE created_at IS NOT NULL
GROUP BY hour_start, traffic_source
