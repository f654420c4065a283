-- uses: bars_with_amounts
WITH every_minute AS (
    SELECT symbol,
        unnest(generate_series(min(kline_start_time), max(kline_start_time), INTERVAL 1 MINUTE))
            AS minute_start
    FROM bars
    GROUP BY symbol
),
matched AS (
    SELECT b.*, minute_start, date_diff('minute', kline_start_time, minute_start) AS stale_minutes
    FROM every_minute m
    ASOF JOIN bars_with_amounts b ON m.symbol = b.symbol AND minute_start >= kline_start_time
)
SELECT symbol,
    minute_start AS kline_start_time,
    if(stale_minutes = 0, COLUMNS('.*_price'), close_price) AS '\0',
    if(stale_minutes = 0, base_asset_volume, 0) AS base_asset_volume,
    if(stale_minutes = 0, number_of_trades, 0) AS number_of_trades,
    stale_minutes
FROM matched
