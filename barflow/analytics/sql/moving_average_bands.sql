-- uses: bars
SELECT symbol, kline_start_time, close_price,
    avg(close_price) OVER last_20 AS middle_band,
    middle_band + 2 * stddev_pop(close_price) OVER last_20 AS upper_band,
    middle_band - 2 * stddev_pop(close_price) OVER last_20 AS lower_band
FROM bars
WINDOW last_20 AS (PARTITION BY symbol ORDER BY kline_start_time ROWS 19 PRECEDING)
QUALIFY count(*) OVER last_20 = 20
