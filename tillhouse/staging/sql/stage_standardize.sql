WITH squeezed AS (
    SELECT line_id, nullif(trim(regexp_replace(COLUMNS(* EXCLUDE (line_id)), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' '), '')
    FROM landing_users
)
SELECT line_id, first_name, last_name, lower(email) AS email, upper(gender) AS gender, state, street_address,
       postal_code, city, upper(country) AS country, lower(traffic_source) AS traffic_source
FROM squeezed
