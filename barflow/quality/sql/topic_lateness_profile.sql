-- uses: messages
WITH delays AS (
    SELECT topic_partition, is_kline_closed,
        max(event_ms) OVER (PARTITION BY topic_partition ORDER BY log_offset) - event_ms AS delay
    FROM messages
)
SELECT topic_partition,
    CASE
        WHEN delay = 0 THEN 'in_order'
        WHEN delay <= 1000 THEN 'second'
        WHEN delay <= 60000 THEN 'minute'
        WHEN delay <= 600000 THEN 'ten_minutes'
        WHEN delay <= 3600000 THEN 'hour'
        ELSE 'longer'
    END AS band,
    count(*) AS message_count,
    count(*) FILTER (is_kline_closed) AS closed_count,
    max(delay) AS max_delay_ms
FROM delays
GROUP BY ALL
