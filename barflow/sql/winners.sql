-- uses: messages
-- Per symbol and second: closed before open, then the newest, then the first to arrive.
SELECT *, count(*) OVER (PARTITION BY symbol, event_time) AS message_count
FROM messages
QUALIFY row_number() OVER (
    PARTITION BY symbol, event_time
    ORDER BY is_kline_closed DESC, event_ms DESC, logged_at, topic_partition, log_offset
) = 1
