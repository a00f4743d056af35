WITH gaps AS (
    SELECT id, email, created_at, age,
           CASE WHEN trim(COLUMNS('gender|city|state|country|traffic_source'), ' ') <> ''
                THEN COLUMNS('gender|city|state|country|traffic_source') END
    FROM shop_users
    WHERE trim(email, ' ') <> '' AND created_at IS NOT NULL
)
SELECT id, email, created_at, age, coalesce(gender, 'Unknown') AS gender, coalesce(city, 'Unknown') AS city,
       coalesce(state, 'Unknown') AS state, coalesce(country, 'Unknown') AS country,
       coalesce(traffic_source, 'Unknown') AS traffic_source,
       (5 - list_count([gaps.gender, gaps.city, gaps.state, gaps.country, gaps.traffic_source]))::INTEGER
           AS filled_fields
FROM gaps
