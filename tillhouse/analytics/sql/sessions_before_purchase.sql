WITH signed_in AS (
    SELECT *, min(created_at) OVER (PARTITION BY user_id, session_id) AS start
    FROM web_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND created_at IS NOT NULL
),
firsts AS (
    SELECT * FROM signed_in WHERE event_type = 'purchase'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) = 1
)
SELECT user_id, created_at AS first_purchase_at, session_id AS purchase_session_id,
       (SELECT count(DISTINCT session_id) FROM signed_in e WHERE e.user_id = f.user_id AND e.start < f.start)
           AS visits_before
FROM firsts f
