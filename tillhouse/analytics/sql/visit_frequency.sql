WITH signed_in AS (
    SELECT * FROM web_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND created_at IS NOT NULL
),
sessions AS (
    SELECT user_id, min(created_at) AS start,
           epoch_us(start) - epoch_us(lag(start) OVER (PARTITION BY user_id ORDER BY start)) AS gap
    FROM signed_in GROUP BY user_id, session_id
)
SELECT user_id, count(*) AS visits,
       (SELECT count(DISTINCT created_at::DATE) FROM signed_in e WHERE e.user_id = s.user_id) AS active_days,
       min(start) AS first_visit_at, max(start) AS last_visit_at, avg(gap) / 8.64e10 AS mean_gap_days
FROM sessions s
GROUP BY user_id
