-- uses: bars_with_amounts
SELECT kline_start_time::DATE AS trade_date, symbol,
    row_number() OVER (
        PARTITION BY trade_date ORDER BY sum(quote_asset_volume) DESC, symbol
    )::INTEGER AS place,
    sum(quote_asset_volume) AS turnover,
    count(*) AS bar_count,
    arg_max(close_price, kline_start_time) AS last_close
FROM bars_with_amounts
WHERE contains(symbol, 'USDT')
GROUP BY trade_date, symbol
QUALIFY place <= 100
