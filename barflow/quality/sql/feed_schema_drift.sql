-- uses: json_records
WITH objects AS (
    SELECT frame_id, received_at, unnest(['top', 'k']) AS scope,
        unnest([message::JSON, message -> '$.k']) AS object
    FROM json_records
    WHERE origin = 'feed' AND list_contains(json_keys(message), 'k')
),
names AS (
    SELECT *, unnest(list_distinct(json_keys(object))) AS field_name
    FROM objects
    WHERE json_type(object) = 'OBJECT'
),
fields AS (
    SELECT *,
        CASE json_type(object, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array'
            ELSE 'number'
        END AS json_type
    FROM names
)
SELECT scope, field_name, json_type,
    count(*) AS frame_count,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen,
    CASE scope || ' ' || json_type
        WHEN 'top string' THEN field_name IN ('e', 's')
        WHEN 'top number' THEN field_name = 'E'
        WHEN 'top object' THEN field_name = 'k'
        WHEN 'k number' THEN field_name IN ('t', 'T', 'f', 'L', 'n')
        WHEN 'k boolean' THEN field_name = 'x'
        WHEN 'k string' THEN field_name IN ('s', 'i', 'o', 'c', 'h', 'l', 'v', 'q', 'V', 'Q', 'B')
        ELSE false
    END AS expected
FROM fields
GROUP BY scope, field_name, json_type
