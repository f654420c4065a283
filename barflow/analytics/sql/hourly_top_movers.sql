-- uses: bars
WITH moves AS (
    SELECT date_trunc('hour', kline_start_time) AS hour_start, symbol,
        arg_min(open_price, kline_start_time) AS first_open,
        arg_max(close_price, kline_start_time) AS last_close,
        last_close / first_open AS price_ratio,
        if(price_ratio > 1, 'gainer', 'loser') AS direction,
        count(*) AS bar_count
    FROM bars
    GROUP BY hour_start, symbol
)
SELECT hour_start, direction,
    row_number() OVER (
        PARTITION BY hour_start, direction
        ORDER BY if(direction = 'gainer', -price_ratio, price_ratio), symbol
    )::INTEGER AS place,
    symbol, first_open AS open_price, last_close AS close_price, price_ratio, bar_count
FROM moves
WHERE price_ratio <> 1
QUALIFY place <= 10
