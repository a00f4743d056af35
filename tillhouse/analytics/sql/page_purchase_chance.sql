WITH RECURSIVE steps AS (
    SELECT split_part(uri, '?', 1) AS page, (lead(event_type) OVER visit = 'purchase') IS TRUE AS buys,
           if(buys, NULL, lead(page) OVER visit) AS next_page
    FROM web_events
    WHERE uri IS NOT NULL AND session_id IS NOT NULL
    WINDOW visit AS (PARTITION BY session_id ORDER BY sequence_number, id)
    QUALIFY (bool_or(event_type = 'purchase') OVER visit) IS NOT TRUE
),
chances(depth, page, chance) AS (
    SELECT 1, page, avg(buys::INTEGER) FROM steps GROUP BY page
    UNION ALL
    SELECT own.depth + 1, s.page, avg(if(buys, 1, coalesce(onward.chance, 0)))
    FROM steps s JOIN chances own USING (page) LEFT JOIN chances onward ON onward.page = s.next_page
    WHERE own.depth < 20
    GROUP BY own.depth, s.page
)
SELECT page, count(*) AS moves, avg(buys::INTEGER) AS direct_chance, chance AS purchase_chance
FROM steps JOIN chances USING (page)
WHERE depth = 20
GROUP BY page, chance
