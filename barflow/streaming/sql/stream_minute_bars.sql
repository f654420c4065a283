-- uses: trade_bars
SELECT *
FROM trade_bars
WHERE kline_start_time + INTERVAL 2 MINUTE <= (SELECT max(traded_at) FROM trades)
