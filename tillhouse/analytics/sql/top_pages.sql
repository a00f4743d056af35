SELECT split_part(uri, '?', 1) AS page, (row_number() OVER (ORDER BY count(*) DESC, page))::INTEGER AS page_rank,
       count(*) AS event_count, count(DISTINCT session_id) AS visits, count(DISTINCT user_id) AS visitors
FROM web_events
WHERE uri IS NOT NULL
GROUP BY page
QUALIFY page_rank <= 100
