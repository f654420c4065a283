-- uses: bars
WITH peaks AS (
    SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY kline_start_time) AS peak
    FROM bars
),
troughs AS (
    SELECT symbol, kline_start_time AS trough_time, close_price AS trough_price,
        peak AS peak_price, 1 - close_price / peak AS depth
    FROM peaks
    WHERE depth > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth DESC, kline_start_time) = 1
)
SELECT symbol,
    coalesce(depth, 0) AS max_drawdown,
    min(kline_start_time) FILTER (close_price = peak_price) AS peak_time,
    peak_price, trough_time, trough_price,
    min(kline_start_time) FILTER (kline_start_time > trough_time AND close_price >= peak_price)
        AS recovery_time
FROM bars
LEFT JOIN troughs USING (symbol)
GROUP BY symbol, depth, peak_price, trough_time, trough_price
