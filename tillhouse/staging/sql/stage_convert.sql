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
),
checked AS (
    SELECT line_id, column_name, place, if(kind = 'text', left(raw_value, size), bare) AS value,
           CASE kind
               WHEN 'text' THEN length(rtrim(raw_value, ' ')) <= size
               WHEN 'integer' THEN regexp_full_match(bare, '[+-]?[0-9]+(\.0+)?') AND
                   try_cast(split_part(bare, '.', 1) AS HUGEINT) BETWEEN -(1::HUGEINT << size)
                       AND (1::HUGEINT << size) - 1
               WHEN 'double' THEN regexp_full_match(bare, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                   AND isfinite(try_cast(bare AS DOUBLE))
               ELSE year(try_cast(left(bare, 10) AS DATE)) > 0 AND regexp_full_match(bare,
                   '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z| UTC|[+-]\d\d(:\d\d)?)?)?')
           END IS TRUE AS valid
    FROM fields JOIN declared USING (column_name)
    WHERE kind = 'text' OR bare <> ''
),
records AS (
    SELECT line_id, map_from_entries(list((column_name, value)) FILTER (valid)) AS v,
           coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (NOT valid), '') AS bad_columns
    FROM landing_users LEFT JOIN checked USING (line_id)
    GROUP BY line_id
)
SELECT line_id, split_part(v['id'], '.', 1)::BIGINT AS id, v['first_name'] AS first_name, v['last_name'] AS last_name,
       v['email'] AS email, split_part(v['age'], '.', 1)::SMALLINT AS age, v['gender'] AS gender, v['state'] AS state,
       v['street_address'] AS street_address, v['postal_code'] AS postal_code, v['city'] AS city,
       v['country'] AS country, v['latitude']::DOUBLE AS latitude, v['longitude']::DOUBLE AS longitude,
       v['traffic_source'] AS traffic_source,
       regexp_extract(v['created_at'], '^.{10}([ T][0-9:.]+)?')::TIMESTAMP AS created_at,
       bad_columns, bad_columns = '' AS accepted
FROM records
