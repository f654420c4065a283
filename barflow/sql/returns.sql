-- uses: bars
-- The bars that follow one of a minute earlier, with their log return.
SELECT b.symbol, b.kline_start_time, b.close_price,
    a.close_price AS earlier_close,
    ln(a.close_price / a.open_price) AS earlier_move,
    ln(b.close_price / a.close_price) AS log_return
FROM bars a
JOIN bars b ON b.symbol = a.symbol AND b.kline_start_time = a.kline_start_time + INTERVAL 1 MINUTE
