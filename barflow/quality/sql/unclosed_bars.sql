WITH updates AS (
    SELECT *
    FROM silver_klines
    WHERE kline_interval = '1m' AND year(event_time) > 1970 AND year(kline_start_time) > 1970
)
SELECT symbol, kline_start_time,
    event_time AS last_event_time,
    count(*) OVER bar AS update_count,
    open_price, close_price, high_price, low_price, base_asset_volume, number_of_trades
FROM updates
WHERE kline_start_time + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM updates)
WINDOW bar AS (PARTITION BY symbol, kline_start_time)
QUALIFY event_time = max(event_time) OVER bar AND NOT bool_or(is_kline_closed) OVER bar
