-- uses: bars
WITH directed AS (
    SELECT symbol, kline_start_time, close_price,
        avg(close_price) OVER (series ROWS 4 PRECEDING) AS fast_mean,
        avg(close_price) OVER (series ROWS 19 PRECEDING) AS slow_mean,
        if(fast_mean > slow_mean, 'up', 'down') AS direction
    FROM bars
    WINDOW series AS (PARTITION BY symbol ORDER BY kline_start_time)
    QUALIFY row_number() OVER series >= 20 AND abs(fast_mean - slow_mean) > 1e-9 * slow_mean
),
crossings AS (
    SELECT *
    FROM directed
    QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY kline_start_time)
)
SELECT symbol, kline_start_time, direction, close_price, fast_mean, slow_mean,
    lead(kline_start_time) OVER onward AS next_cross_time,
    lead(close_price) OVER onward / close_price AS price_ratio
FROM crossings
WINDOW onward AS (PARTITION BY symbol ORDER BY kline_start_time)
