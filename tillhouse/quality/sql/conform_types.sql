WITH fields AS (
    SELECT line_id, column_name, raw_value, trim(raw_value, ' ') AS bare
    FROM (UNPIVOT landing_users ON COLUMNS(* EXCLUDE (line_id)) INTO NAME column_name VALUE raw_value)
),
-- size is the limit of a text in code points, or of an integer in bits.
declared(place, column_name, kind, size) AS (
    VALUES (1, 'id', 'integer', 63), (2, 'first_name', 'text', 255), (3, 'last_name', 'text', 255),
           (4, 'email', 'text', 255), (5, 'age', 'integer', 15), (6, 'gender', 'text', 20),
           (7, 'state', 'text', 255), (8, 'street_address', 'text', 255), (9, 'postal_code', 'text', 20),
           (10, 'city', 'text', 255), (11, 'country', 'text', 100), (12, 'latitude', 'double', NULL),
           (13, 'longitude', 'double', NULL), (14, 'traffic_source', 'text', 100), (15, 'created_at', 'time', NULL)
)
SELECT line_id, column_name, raw_value,
       CASE
           WHEN kind = 'text' THEN if(length(rtrim(raw_value, ' ')) > size, 'too_long', NULL)
           WHEN kind = 'integer' AND regexp_full_match(bare, '[+-]?[0-9]+') THEN if(
               try_cast(bare AS HUGEINT) BETWEEN -(1::HUGEINT << size) AND (1::HUGEINT << size) - 1, NULL,
               'out_of_range')
           WHEN kind = 'double' AND regexp_full_match(bare, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
               THEN if(isfinite(try_cast(bare AS DOUBLE)), NULL, 'out_of_range')
           WHEN kind = 'time' AND year(try_cast(left(bare, 10) AS DATE)) > 0 AND regexp_full_match(bare,
               '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z| UTC|[+-]\d\d(:\d\d)?)?)?') THEN NULL
           ELSE 'bad_text'
       END AS reason
FROM fields JOIN declared USING (column_name)
WHERE reason IS NOT NULL
