-- uses: messages
WITH payloads AS (
    SELECT symbol, event_time, payload,
        count(*) AS copies,
        (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) // 1000 AS repeat_ms
    FROM messages
    GROUP BY ALL
)
SELECT symbol,
    sum(copies)::BIGINT AS message_count,
    count(DISTINCT event_time) AS key_count,
    message_count - count(*) AS redelivered,
    count(*) - key_count AS displaced,
    max(repeat_ms) AS longest_repeat_ms
FROM payloads
GROUP BY symbol
