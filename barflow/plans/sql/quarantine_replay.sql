-- uses: typed_records, messages
WITH quarantined AS (
    SELECT topic_partition, log_offset, logged_at, message, try(decode(payload)) AS text
    FROM typed_records
    WHERE origin = 'topic' AND envelope_defect IS NOT NULL
),
unwrapped AS (
    SELECT *,
        CASE
            WHEN message IS NOT NULL THEN message
            WHEN NOT json_valid(text) THEN NULL
            WHEN json_array_length(text) = 1 AND json_type(text, '$[0]') = 'OBJECT'
                THEN (text -> '$[0]')::VARCHAR
        END AS outer_text
    FROM quarantined
),
opened AS (
    SELECT *,
        if(
            json_type(outer_text, '$.k') IS NULL AND json_type(outer_text, '$.data') = 'OBJECT',
            (outer_text -> '$.data')::VARCHAR,
            outer_text
        ) AS body
    FROM unwrapped
),
fields AS (
    SELECT *,
        if(json_type(body, '$.k') IS NULL, (body -> '$.K'), (body -> '$.k')) AS bar,
        CASE
            WHEN json_type(body, '$.E') = 'DOUBLE'
                THEN try_cast(trunc((body ->> '$.E')::DOUBLE) AS BIGINT)
            WHEN json_type(body, '$.E') LIKE '%BIGINT'
                OR regexp_full_match(body ->> '$.E', '[0-9]+')
                THEN try_cast(body ->> '$.E' AS BIGINT)
        END AS event_ms
    FROM opened
),
rivals AS (
    SELECT topic_partition, log_offset, logged_at, event_ms,
        to_timestamp(event_ms // 1000) AS event_time,
        body ->> '$.s' AS symbol,
        coalesce((bar -> '$.x')::VARCHAR = 'true', false) AS is_kline_closed,
        CASE
            WHEN (bar ->> '$.c') IS NULL THEN 0
            WHEN regexp_full_match(bar ->> '$.c', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN try_cast(bar ->> '$.c' AS DOUBLE)
        END AS close_price
    FROM fields
    WHERE event_ms IS NOT NULL AND json_type(body, '$.s') = 'VARCHAR' AND json_type(bar) = 'OBJECT'
    UNION ALL
    SELECT topic_partition, log_offset, logged_at, event_ms, event_time, symbol, is_kline_closed,
        close_price
    FROM messages
),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY symbol, event_time
            ORDER BY is_kline_closed DESC, event_ms DESC, logged_at, topic_partition, log_offset
        ) AS place
    FROM rivals
)
SELECT topic_partition, log_offset,
    CASE WHEN place = 1 THEN 'restored' WHEN place > 1 THEN 'superseded' ELSE 'unreadable' END
        AS outcome,
    event_time, symbol, is_kline_closed, close_price
FROM quarantined
LEFT JOIN ranked USING (topic_partition, log_offset)
