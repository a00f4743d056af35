WITH sessions AS (
    SELECT first(traffic_source ORDER BY sequence_number, id) AS traffic_source,
           bool_or(event_type = 'purchase') AS bought
    FROM web_events WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT traffic_source, count(*) AS visits, count(*) FILTER (bought) AS purchasing_visits,
       purchasing_visits / visits AS conversion_rate
FROM sessions
GROUP BY traffic_source
