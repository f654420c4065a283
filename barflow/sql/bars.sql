-- Per symbol and minute, the latest row with a real whole-minute start and usable prices.
SELECT *
FROM data_tracks
WHERE year(kline_start_time) > 1970
    AND kline_start_time = date_trunc('minute', kline_start_time)
    AND COLUMNS('.*_price') > 0
    AND isfinite(COLUMNS('.*_price'))
QUALIFY row_number() OVER (PARTITION BY symbol, kline_start_time ORDER BY event_time DESC) = 1
