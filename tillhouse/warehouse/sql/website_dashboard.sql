WITH sessions AS (
    SELECT min(created_at) AS started_at, (epoch_us(max(created_at)) - epoch_us(started_at)) / 6e7 AS minutes,
           first(traffic_source ORDER BY sequence_number, id) AS traffic_source, count(*) = 1 AS bounced,
           bool_or(event_type = 'cart') AS carted, bool_or(event_type = 'purchase') IS TRUE AS purchased
    FROM web_events WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT started_at::DATE AS visit_date, traffic_source, count(*) AS visits, avg(minutes) AS mean_minutes,
       avg(bounced::INTEGER) AS bounce_rate, avg((NOT purchased)::INTEGER) FILTER (carted) AS abandonment_rate,
       avg(purchased::INTEGER) AS conversion_rate
FROM sessions
WHERE started_at IS NOT NULL
GROUP BY visit_date, traffic_source
