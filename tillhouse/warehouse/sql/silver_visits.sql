SELECT session_id, first(user_id ORDER BY sequence_number, id) FILTER (user_id IS NOT NULL) AS user_id,
       min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS event_count,
       first(traffic_source ORDER BY sequence_number, id) AS traffic_source,
       first(browser ORDER BY sequence_number, id) AS browser,
       first(uri ORDER BY sequence_number, id) AS landing_uri, last(uri ORDER BY sequence_number, id) AS exit_uri,
       count(*) FILTER (event_type = 'product') AS product_views,
       count(*) FILTER (event_type = 'cart') > 0 AS carted, count(*) FILTER (event_type = 'purchase') > 0 AS purchased
FROM web_events
WHERE session_id IS NOT NULL
GROUP BY session_id
