-- uses: trades, messages
WITH ranges AS (
    SELECT DISTINCT symbol, kline_start_time, low_price, high_price
    FROM messages
    WHERE is_kline_closed AND kline_interval = '1m'
        AND 0 < low_price AND low_price <= high_price AND isfinite(high_price)
)
SELECT t.symbol, trade_id, traded_at, price, low_price, high_price
FROM trades t
JOIN ranges r ON r.symbol = t.symbol AND kline_start_time = date_trunc('minute', traded_at)
WHERE price < low_price OR price > high_price
