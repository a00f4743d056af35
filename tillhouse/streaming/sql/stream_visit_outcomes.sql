WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTE AS opens
    FROM web_events
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS event_count,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'purchased' WHEN bool_or(event_type = 'cart') THEN 'abandoned'
            ELSE 'browsed' END AS outcome
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at) AS session FROM marked)
GROUP BY user_id, session
