SELECT event_time, symbol, kline_start_time,
    lag(event_time) OVER bar AS previous_event_time,
    number_of_trades - lag(number_of_trades, 1, 0) OVER bar AS added_trades,
    base_asset_volume - lag(base_asset_volume, 1, 0) OVER bar AS added_base_volume,
    quote_asset_volume - lag(quote_asset_volume, 1, 0) OVER bar AS added_quote_volume,
    added_trades < 0 OR added_base_volume < 0 OR added_quote_volume < 0 AS went_back
FROM silver_klines
WHERE year(event_time) > 1970 AND year(kline_start_time) > 1970
    AND base_asset_volume >= 0 AND isfinite(base_asset_volume)
    AND quote_asset_volume >= 0 AND isfinite(quote_asset_volume)
WINDOW bar AS (PARTITION BY symbol, kline_interval, kline_start_time ORDER BY event_time)
