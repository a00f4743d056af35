SELECT browser, count(*) AS event_count, count(*) / sum(count(*)) OVER () AS event_share,
       count(DISTINCT session_id) AS visits, count(DISTINCT user_id) AS visitors
FROM web_events
GROUP BY browser
