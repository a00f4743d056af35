WITH sessions AS (
    SELECT list(event_type ORDER BY sequence_number, id) AS steps
    FROM web_events WHERE session_id IS NOT NULL AND event_type IS NOT NULL GROUP BY session_id
),
paths AS (
    SELECT 'whole' AS scope, list_aggregate(steps, 'string_agg', '>') AS path FROM sessions
    UNION ALL
    SELECT 'to_purchase', list_aggregate(steps[1:list_position(steps, 'purchase')], 'string_agg', '>')
    FROM sessions WHERE list_contains(steps, 'purchase')
)
SELECT scope, (row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, path))::INTEGER AS path_rank, path,
       count(*) AS visits, count(*) / sum(count(*)) OVER (PARTITION BY scope) AS visit_share
FROM paths
GROUP BY scope, path
QUALIFY path_rank <= 50
