WITH judged AS (
    SELECT *, year(event_time) > 1970 AND year(kline_start_time) > 1970 AS in_bar FROM silver_klines
)
SELECT event_time, symbol, event_date, event_hour, is_kline_closed, close_price,
    if(
        in_bar
            AND NOT is_kline_closed
            AND event_time
                < (SELECT date_trunc('hour', max(started_at)) - INTERVAL 12 HOUR FROM load_runs)
            AND (bool_or(is_kline_closed) OVER bar OR event_time < max(event_time) OVER bar),
        'archive',
        'silver'
    ) AS stored_in
FROM judged
WINDOW bar AS (PARTITION BY in_bar, symbol, kline_interval, kline_start_time)
