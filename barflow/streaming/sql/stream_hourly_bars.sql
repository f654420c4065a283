WITH closed AS (
    SELECT *
    FROM silver_klines
    WHERE is_kline_closed AND kline_interval = '1m' AND year(kline_start_time) > 1970
        AND COLUMNS('.*_price') > 0 AND isfinite(COLUMNS('.*_price'))
    QUALIFY row_number() OVER (PARTITION BY symbol, kline_start_time ORDER BY event_time DESC) = 1
)
SELECT symbol,
    time_bucket(INTERVAL 1 HOUR, kline_start_time) AS hour_start,
    arg_min(open_price, kline_start_time) AS open_price,
    arg_max(close_price, kline_start_time) AS close_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    sum(greatest(number_of_trades, 0))::BIGINT AS number_of_trades,
    sum(if(quote_asset_volume > 0 AND isfinite(quote_asset_volume), quote_asset_volume, 0))
        AS quote_asset_volume,
    count(*) AS bar_count
FROM closed
GROUP BY ALL
