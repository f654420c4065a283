-- uses: bars
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY kline_start_time) AS n FROM bars
),
averages AS (
    SELECT symbol, n, kline_start_time,
        close_price AS ema_12, close_price AS ema_26, 0::DOUBLE AS macd_signal
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.n, b.kline_start_time,
        a.ema_12 + 2 / 13 * (b.close_price - a.ema_12) AS fast,
        a.ema_26 + 2 / 27 * (b.close_price - a.ema_26) AS slow,
        a.macd_signal + 2 / 10 * (fast - slow - a.macd_signal)
    FROM averages a
    JOIN numbered b ON b.symbol = a.symbol AND b.n = a.n + 1
)
SELECT symbol, kline_start_time, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal
FROM averages
