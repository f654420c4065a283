-- uses: messages
WITH update_keys AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
        time_bucket(INTERVAL 10 MINUTE, min(logged_at)) + INTERVAL 10 MINUTE AS visible_at,
        visible_at >= hour_start + INTERVAL 1 HOUR AS missed,
        bool_or(is_kline_closed) AS closed
    FROM messages
    GROUP BY symbol, event_time
)
SELECT hour_start,
    count(*) AS key_count,
    count(*) FILTER (missed) AS missed_keys,
    count(*) FILTER (missed AND closed) AS missed_closed_keys,
    max(visible_at) AS complete_at
FROM update_keys
GROUP BY hour_start
