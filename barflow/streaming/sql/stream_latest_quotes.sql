-- uses: messages
SELECT symbol, event_ms, kline_start_time, is_kline_closed,
    open_price, close_price, high_price, low_price, base_asset_volume, number_of_trades
FROM messages
WHERE kline_interval = '1m' AND close_price > 0 AND isfinite(close_price)
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY event_ms DESC, is_kline_closed DESC, logged_at, topic_partition, log_offset
) = 1
