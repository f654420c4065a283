-- uses: json_records
-- Every record with silver's columns, and with its three times in milliseconds.
WITH fields AS (
    SELECT *,
        json_extract_string(message, ['$.s', '$.e', '$.k.s', '$.k.i']) AS texts,
        list_transform(
            json_extract(message, ['$.E', '$.k.t', '$.k.T', '$.k.f', '$.k.L', '$.k.n']),
            lambda v: CASE WHEN json_type(v) LIKE '%BIGINT' THEN try_cast(v AS BIGINT) END
        ) AS integers,
        list_transform(
            json_extract_string(
                coalesce(message, '{}'),
                ['$.k.o', '$.k.c', '$.k.h', '$.k.l', '$.k.v', '$.k.q', '$.k.V', '$.k.Q', '$.k.B']
            ),
            lambda v: CASE
                WHEN v IS NULL THEN 0
                WHEN regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                    THEN try_cast(v AS DOUBLE)
            END
        ) AS numbers
    FROM json_records
),
converted AS (
    SELECT *,
        to_timestamp(coalesce(integers[1], 0) // 1000) AS sent_at,
        {
            'event_time': sent_at,
            'symbol': coalesce(texts[1], 'unknown'),
            'event_type': coalesce(texts[2], 'unknown'),
            'kline_start_time': to_timestamp(coalesce(integers[2], 0) // 1000),
            'kline_close_time': to_timestamp(coalesce(integers[3], 0) // 1000),
            'kline_symbol': coalesce(texts[3], 'unknown'),
            'kline_interval': coalesce(texts[4], 'unknown'),
            'first_trade_id': coalesce(integers[4], -1),
            'last_trade_id': coalesce(integers[5], -1),
            'open_price': numbers[1],
            'close_price': numbers[2],
            'high_price': numbers[3],
            'low_price': numbers[4],
            'base_asset_volume': numbers[5],
            'number_of_trades': coalesce(integers[6], 0),
            'is_kline_closed': coalesce(json_extract(message, '$.k.x')::VARCHAR = 'true', false),
            'quote_asset_volume': numbers[6],
            'taker_buy_base_asset_volume': numbers[7],
            'taker_buy_quote_asset_volume': numbers[8],
            'ignore_field': numbers[9],
            'event_date': timezone('Asia/Ho_Chi_Minh', sent_at)::DATE,
            'event_hour': hour(timezone('Asia/Ho_Chi_Minh', sent_at))::INTEGER
        } AS silver
    FROM fields
)
SELECT origin, topic_partition, log_offset, logged_at, payload, frame_id, received_at, message,
    CASE
        WHEN origin = 'topic' AND coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
        WHEN message IS NULL THEN 'not_object'
        WHEN integers[1] IS NULL THEN 'bad_event_time'
        WHEN json_type(message, '$.s') IS DISTINCT FROM 'VARCHAR' THEN 'bad_symbol'
        WHEN json_type(message, '$.k') IS DISTINCT FROM 'OBJECT' THEN 'bad_bar'
    END AS envelope_defect,
    list_count(numbers) < len(numbers) AS has_bad_number,
    integers[1] AS event_ms,
    integers[2] AS start_ms,
    integers[3] AS close_ms,
    silver,
    unnest(silver)
FROM converted
