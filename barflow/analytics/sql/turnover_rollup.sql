-- uses: bars_with_amounts
WITH totals AS (
    SELECT ['symbol_day', 'symbol', 'day', 'total'][grouping(symbol, trade_date) + 1] AS grain,
        symbol, trade_date,
        count(*) AS bar_count,
        sum(number_of_trades)::BIGINT AS number_of_trades,
        sum(quote_asset_volume) AS quote_asset_volume,
        sum(taker_buy_quote_asset_volume) AS taker_buy_quote_asset_volume
    FROM (SELECT *, kline_start_time::DATE AS trade_date FROM bars_with_amounts)
    GROUP BY CUBE (symbol, trade_date)
)
SELECT *,
    taker_buy_quote_asset_volume / nullif(quote_asset_volume, 0) AS taker_buy_share,
    quote_asset_volume / nullif(number_of_trades, 0) AS mean_trade_value
FROM totals
WHERE bar_count > 0
