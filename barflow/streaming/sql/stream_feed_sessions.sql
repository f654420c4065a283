-- uses: messages
WITH pauses AS (
    SELECT symbol, event_ms, is_kline_closed,
        event_ms - lag(event_ms) OVER (PARTITION BY symbol ORDER BY event_ms) AS pause_ms
    FROM messages
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause_ms > 60000) OVER (PARTITION BY symbol ORDER BY event_ms) AS stretch
    FROM pauses
)
SELECT symbol,
    timezone('UTC', epoch_ms(min(event_ms))) AS session_start,
    timezone('UTC', epoch_ms(max(event_ms))) AS session_last,
    count(*) AS message_count,
    count(*) FILTER (is_kline_closed) AS closed_count
FROM numbered
GROUP BY symbol, stretch
HAVING max(event_ms) + 120000 <= (SELECT max(event_ms) FROM messages)
