WITH periods AS (
    SELECT grain, date_trunc(grain, created_at)::DATE AS period_start, count(*) AS new_users
    FROM (SELECT created_at, unnest(['day', 'week', 'month']) AS grain FROM shop_users WHERE created_at IS NOT NULL)
    GROUP BY ALL
)
SELECT p.*, (sum(p.new_users) OVER in_time)::BIGINT AS running_total,
       if(row_number() OVER in_time > 1, p.new_users - coalesce(q.new_users, 0), NULL) AS user_change
FROM periods p LEFT JOIN periods q ON q.grain = p.grain
    AND q.period_start = p.period_start - ('1 ' || p.grain)::INTERVAL
WINDOW in_time AS (PARTITION BY p.grain ORDER BY p.period_start)
