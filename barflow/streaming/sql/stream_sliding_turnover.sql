-- uses: trades
SELECT symbol,
    time_bucket(INTERVAL 1 MINUTE, traded_at) - to_minutes(minutes_back) AS window_start,
    count(*) AS trade_count,
    sum(value) AS turnover,
    sum(value) / sum(quantity) AS vwap,
    sum(if(taker_buys, value, 0)) / sum(value) AS taker_buy_share
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM trades)
WHERE window_start + INTERVAL 6 MINUTE <= (SELECT max(traded_at) FROM trades)
GROUP BY ALL
