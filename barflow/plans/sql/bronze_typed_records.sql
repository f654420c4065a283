-- uses: typed_records
WITH records AS (
    SELECT topic_partition, log_offset, unnest(silver),
        timezone('UTC', epoch_ms(coalesce(event_ms, 0))) AS sent_at,
        timezone('UTC', epoch_ms(coalesce(start_ms, 0))) AS starts_at,
        timezone('UTC', epoch_ms(coalesce(close_ms, 0))) AS closes_at
    FROM typed_records
    WHERE origin = 'topic'
)
SELECT * EXCLUDE (sent_at, starts_at, closes_at) REPLACE (
    sent_at AS event_time,
    starts_at AS kline_start_time,
    closes_at AS kline_close_time,
    timezone('Asia/Ho_Chi_Minh', sent_at)::DATE AS event_date,
    hour(timezone('Asia/Ho_Chi_Minh', sent_at))::INTEGER AS event_hour
)
FROM records
