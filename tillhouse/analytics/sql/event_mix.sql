SELECT event_type, count(*) AS event_count, count(*) / sum(count(*)) OVER () AS event_share,
       count(*) - count(user_id) AS anonymous_events
FROM web_events
GROUP BY event_type
