WITH paths AS (
    SELECT string_agg(list_position(['product', 'cart', 'purchase'], event_type), '' ORDER BY sequence_number, id)
        AS path
    FROM web_events WHERE session_id IS NOT NULL GROUP BY session_id
),
reached AS (
    SELECT [count(*), count(*) FILTER (path LIKE '%1%'), count(*) FILTER (path LIKE '%1%2%'),
            count(*) FILTER (path LIKE '%1%2%3%')] AS counts
    FROM paths
)
SELECT step_no, ['product', 'cart', 'purchase'][step_no] AS event_type, counts[step_no + 1] AS visits,
       counts[step_no] - visits AS dropped, visits / nullif(counts[step_no], 0) AS step_rate
FROM (SELECT counts, unnest([1, 2, 3]) AS step_no FROM reached)
