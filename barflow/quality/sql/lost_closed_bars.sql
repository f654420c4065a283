-- uses: messages
WITH arrivals AS (
    SELECT *, row_number() OVER (ORDER BY logged_at, topic_partition, log_offset) AS arrival
    FROM messages
)
SELECT symbol, event_time,
    first(kline_start_time ORDER BY arrival) AS kept_start_time,
    first(close_price ORDER BY arrival) AS kept_close_price,
    first(kline_start_time ORDER BY arrival) FILTER (is_kline_closed) AS lost_start_time,
    first(close_price ORDER BY arrival) FILTER (is_kline_closed) AS lost_close_price,
    count(*) FILTER (is_kline_closed) AS closed_messages
FROM arrivals
GROUP BY symbol, event_time
HAVING closed_messages > 0 AND NOT first(is_kline_closed ORDER BY arrival)
