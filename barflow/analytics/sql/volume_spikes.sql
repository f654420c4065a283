-- uses: bars
SELECT symbol, kline_start_time, quote_asset_volume,
    count(*) OVER history AS history_bars,
    median(quote_asset_volume) OVER history AS median_volume,
    quote_asset_volume / median_volume AS volume_ratio
FROM bars
JOIN (SELECT DISTINCT * FROM trade_tracks) USING (event_time, symbol)
WHERE quote_asset_volume >= 0 AND isfinite(quote_asset_volume)
WINDOW history AS (
    PARTITION BY symbol ORDER BY kline_start_time
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
)
QUALIFY history_bars >= 20 AND median_volume > 0 AND quote_asset_volume > 5 * median_volume
